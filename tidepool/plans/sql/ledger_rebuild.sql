WITH first AS (
  SELECT *, sha256(content) AS h FROM landed_objects WHERE zone = 'raw' AND content IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sha256(content) ORDER BY landed_at NULLS FIRST, file_path) = 1)
SELECT h[1:8] || '-' || h[9:12] || '-' || h[13:16] || '-' || h[17:20] || '-' || h[21:32] AS ingestion_id, source_system,
  CASE content_type WHEN 'application/json' THEN 'json' WHEN 'text/csv' THEN 'csv'
    WHEN 'application/octet-stream' THEN 'parquet' ELSE 'unknown' END AS file_type,
  'https://api.' || source_system || '.example.net/v1/listings/' || endpoint AS source_url, endpoint,
  octet_length(content) AS bytes_size, h AS content_hash, regexp_extract(file_path, '[^/]*$') AS batch_id, file_path,
  landed_at AS created_at, 'completed' AS bronze_status, 'pending' AS silver_status,
  landed_at AS bronze_started_at, landed_at AS bronze_finished_at,
  CAST(NULL AS TIMESTAMP) AS silver_started_at, CAST(NULL AS TIMESTAMP) AS silver_finished_at,
  0 AS bronze_run_duration_seconds, CAST(NULL AS BIGINT) AS silver_run_duration_seconds, CAST(NULL AS VARCHAR) AS error_msg
FROM first
