SELECT ingestion_id, batch_id, file_path, endpoint
FROM ingest_ledger
WHERE silver_status = 'failed' AND endpoint = 'events'
