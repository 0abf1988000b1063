SELECT l.ingestion_id,
  coalesce(sha256(o.content) = l.content_hash, false) AS hash_ok,
  coalesce(octet_length(o.content) = l.bytes_size, false) AS size_ok,
  coalesce((l.file_type = 'json' AND o.content_type = 'application/json')
        OR (l.file_type = 'csv' AND o.content_type = 'text/csv'), false) AS type_ok
FROM ingest_ledger l JOIN landed_objects o ON o.file_path = l.file_path
