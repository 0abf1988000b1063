SELECT file_path, source_system, endpoint, zone, octet_length(content) AS size, landed_at
FROM landed_objects
WHERE file_path NOT IN (SELECT file_path FROM ingest_ledger)
