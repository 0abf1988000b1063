SELECT * EXCLUDE (hit) REPLACE (
    CASE WHEN hit THEN 'pending' ELSE silver_status END AS silver_status,
    CASE WHEN hit THEN NULL ELSE silver_started_at END AS silver_started_at,
    CASE WHEN hit THEN NULL ELSE silver_finished_at END AS silver_finished_at,
    CASE WHEN hit THEN NULL ELSE silver_run_duration_seconds END AS silver_run_duration_seconds,
    CASE WHEN hit THEN NULL ELSE error_msg END AS error_msg),
  hit AS changed
FROM (SELECT *, silver_status = 'failed' AND endpoint = 'events' AS hit FROM ingest_ledger)
