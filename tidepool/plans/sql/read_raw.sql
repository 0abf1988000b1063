SELECT l.ingestion_id, l.file_path, o.content, o.file_path IS NOT NULL AS found
FROM ingest_ledger l LEFT JOIN landed_objects o ON o.file_path = l.file_path
