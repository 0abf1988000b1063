SELECT * REPLACE (
    CASE WHEN bronze_status = 'processing' THEN 'failed' ELSE bronze_status END AS bronze_status,
    CASE WHEN bronze_status = 'processing' THEN 'object store unavailable' ELSE error_msg END AS error_msg),
  bronze_status = 'processing' AS changed
FROM ingest_ledger
