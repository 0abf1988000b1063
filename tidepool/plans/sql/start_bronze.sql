SELECT * REPLACE (
    CASE WHEN bronze_status = 'pending' THEN 'processing' ELSE bronze_status END AS bronze_status,
    CASE WHEN bronze_status = 'pending' THEN TIMESTAMPTZ '2026-07-01 00:00:00+00'
         ELSE bronze_started_at END AS bronze_started_at),
  bronze_status = 'pending' AS changed
FROM ingest_ledger
