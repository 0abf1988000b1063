WITH s AS (
  SELECT endpoint, 'bronze' AS stage, error_msg, created_at FROM ingest_ledger WHERE bronze_status = 'failed'
  UNION ALL
  SELECT endpoint, 'silver', error_msg, created_at FROM ingest_ledger WHERE silver_status = 'failed')
SELECT endpoint, stage, trim(regexp_extract(error_msg, '^([^\r\n]*)', 1)) AS error,
  count(*) AS jobs, min(created_at) AS oldest
FROM s GROUP BY ALL
