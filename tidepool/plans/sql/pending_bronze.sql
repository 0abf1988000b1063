SELECT ingestion_id, batch_id, file_path, endpoint
FROM ingest_ledger
WHERE bronze_status = 'pending' AND silver_status = 'pending'
