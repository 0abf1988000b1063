SELECT * REPLACE (
    CASE WHEN silver_status = 'pending' THEN 'processing' ELSE silver_status END AS silver_status,
    CASE WHEN silver_status = 'pending' THEN TIMESTAMPTZ '2026-07-01 00:00:00+00'
         ELSE silver_started_at END AS silver_started_at),
  silver_status = 'pending' AS changed
FROM ingest_ledger
