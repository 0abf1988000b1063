WITH a AS (
  SELECT DISTINCT arrival_id, source_system, endpoint, file_type, source_url, arrived_at,
    sha256(content) AS h, octet_length(content) AS n
  FROM arrivals WHERE content IS NOT NULL),
fresh AS (
  SELECT * FROM a WHERE h NOT IN (SELECT content_hash FROM ingest_ledger)
  QUALIFY row_number() OVER (PARTITION BY h ORDER BY arrived_at, arrival_id) = 1)
SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4)
    || '-' || substr(h, 21, 12) AS ingestion_id,
  source_system, file_type, source_url, endpoint, n AS bytes_size, h AS content_hash,
  source_system || '_' || endpoint || '_2026-07-01_' || h || '.' || file_type AS batch_id,
  source_system || '/' || endpoint || '/raw/' || source_system || '_' || endpoint || '_2026-07-01_' || h
    || '.' || file_type AS file_path,
  TIMESTAMPTZ '2026-07-01 00:00:00+00' AS created_at, 'pending' AS bronze_status, 'pending' AS silver_status,
  CAST(NULL AS TIMESTAMPTZ) AS bronze_started_at, CAST(NULL AS TIMESTAMPTZ) AS bronze_finished_at,
  CAST(NULL AS TIMESTAMPTZ) AS silver_started_at, CAST(NULL AS TIMESTAMPTZ) AS silver_finished_at,
  CAST(NULL AS BIGINT) AS bronze_run_duration_seconds, CAST(NULL AS BIGINT) AS silver_run_duration_seconds,
  CAST(NULL AS VARCHAR) AS error_msg
FROM fresh
