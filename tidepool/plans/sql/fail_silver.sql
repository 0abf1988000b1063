SELECT * REPLACE (
    CASE WHEN silver_status = 'processing' THEN 'failed' ELSE silver_status END AS silver_status,
    CASE WHEN silver_status = 'processing' THEN 'bad payload' ELSE error_msg END AS error_msg),
  silver_status = 'processing' AS changed
FROM ingest_ledger
