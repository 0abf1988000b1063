WITH s AS (
  SELECT ingestion_id, 'bronze' AS stage, bronze_status AS st, bronze_started_at AS st_at,
         bronze_finished_at AS fin, bronze_run_duration_seconds AS dur FROM ingest_ledger
  UNION ALL
  SELECT ingestion_id, 'silver', silver_status, silver_started_at, silver_finished_at,
         silver_run_duration_seconds FROM ingest_ledger)
SELECT ingestion_id, stage, 'finish_without_completion' AS rule FROM s
  WHERE (fin IS NOT NULL OR dur IS NOT NULL) AND st <> 'completed'
UNION ALL
SELECT ingestion_id, stage, 'completion_without_finish' FROM s WHERE st = 'completed' AND fin IS NULL
UNION ALL
SELECT ingestion_id, stage, 'start_missing' FROM s
  WHERE st IN ('processing', 'completed', 'failed') AND st_at IS NULL
UNION ALL
SELECT ingestion_id, stage, 'duration_mismatch' FROM s
  WHERE dur <> CAST(round((epoch_us(fin) - epoch_us(st_at)) / 1e6) AS BIGINT)
UNION ALL
SELECT ingestion_id, 'both', 'silver_before_bronze' FROM ingest_ledger
  WHERE silver_status <> 'pending' AND bronze_status <> 'completed'
UNION ALL
SELECT ingestion_id, 'both', 'failed_without_error' FROM ingest_ledger
  WHERE (bronze_status = 'failed' OR silver_status = 'failed') AND error_msg IS NULL
