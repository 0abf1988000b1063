SELECT ingestion_id, batch_id, file_path, endpoint
FROM ingest_ledger
WHERE bronze_status = 'completed' AND silver_status = 'pending'
