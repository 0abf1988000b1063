SELECT * EXCLUDE (hit) REPLACE (
    CASE WHEN hit THEN 'pending' ELSE bronze_status END AS bronze_status,
    CASE WHEN hit THEN NULL ELSE bronze_started_at END AS bronze_started_at,
    CASE WHEN hit THEN NULL ELSE bronze_finished_at END AS bronze_finished_at,
    CASE WHEN hit THEN NULL ELSE bronze_run_duration_seconds END AS bronze_run_duration_seconds,
    CASE WHEN hit THEN NULL ELSE error_msg END AS error_msg),
  hit AS changed
FROM (SELECT *, bronze_status = 'failed' AND endpoint = 'events' AS hit FROM ingest_ledger)
