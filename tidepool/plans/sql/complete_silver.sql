SELECT * REPLACE (
    CASE WHEN silver_status = 'processing' THEN 'completed' ELSE silver_status END AS silver_status,
    CASE WHEN silver_status = 'processing' THEN TIMESTAMPTZ '2026-07-01 00:00:00+00'
         ELSE silver_finished_at END AS silver_finished_at,
    CASE WHEN silver_status = 'processing'
         THEN CAST(round((epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(silver_started_at)) / 1e6) AS BIGINT)
         ELSE silver_run_duration_seconds END AS silver_run_duration_seconds),
  silver_status = 'processing' AS changed
FROM ingest_ledger
