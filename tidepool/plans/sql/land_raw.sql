WITH a AS (SELECT DISTINCT * FROM arrivals WHERE content IS NOT NULL AND file_type IN ('json', 'csv')),
p AS (
  SELECT *, source_system || '/' || endpoint || '/raw/' || source_system || '_' || endpoint
    || '_2026-07-01_' || sha256(content) || '.' || file_type AS file_path
  FROM a),
n AS (
  SELECT * FROM p WHERE file_path NOT IN (SELECT file_path FROM landed_objects)
  QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY arrived_at, arrival_id) = 1)
SELECT file_path, source_system, endpoint, zone, content_type, content, landed_at FROM landed_objects
UNION ALL
SELECT file_path, source_system, endpoint, 'raw',
  CASE file_type WHEN 'json' THEN 'application/json' ELSE 'text/csv' END, content,
  TIMESTAMPTZ '2026-07-01 00:00:00+00'
FROM n
