SELECT l.ingestion_id, l.batch_id, l.file_path, o.content
FROM ingest_ledger l LEFT JOIN landed_objects o ON o.file_path = l.file_path
WHERE l.bronze_status = 'completed' AND l.silver_status = 'pending' AND l.endpoint = 'events'
