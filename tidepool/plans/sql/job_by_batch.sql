SELECT ingestion_id, batch_id, file_path, endpoint, bronze_status, silver_status
FROM ingest_ledger
WHERE batch_id IN (
  SELECT regexp_extract(file_path, '([^/]*)$', 1) FROM landed_objects WHERE zone = 'raw')
