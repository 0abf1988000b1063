SELECT * REPLACE (
    CASE WHEN bronze_status = 'processing' THEN 'completed' ELSE bronze_status END AS bronze_status,
    CASE WHEN bronze_status = 'processing' THEN TIMESTAMPTZ '2026-07-01 00:00:00+00'
         ELSE bronze_finished_at END AS bronze_finished_at,
    CASE WHEN bronze_status = 'processing'
         THEN CAST(round((epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(bronze_started_at)) / 1e6) AS BIGINT)
         ELSE bronze_run_duration_seconds END AS bronze_run_duration_seconds),
  bronze_status = 'processing' AS changed
FROM ingest_ledger
