SELECT file_path, octet_length(content) AS size, landed_at
FROM landed_objects
WHERE source_system = 'tixhub' AND endpoint = 'events' AND zone = 'raw'
