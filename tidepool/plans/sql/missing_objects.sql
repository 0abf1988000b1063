SELECT ingestion_id, batch_id, file_path, endpoint, silver_status
FROM ingest_ledger
WHERE bronze_status = 'completed'
  AND file_path NOT IN (SELECT file_path FROM landed_objects)
