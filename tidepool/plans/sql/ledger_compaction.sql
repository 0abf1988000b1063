WITH newest AS (
  SELECT * FROM ledger_segments
  QUALIFY row_number() OVER (PARTITION BY ingestion_id ORDER BY segment_id DESC) = 1)
SELECT ingestion_id, source_system, file_type, source_url, endpoint, bytes_size, content_hash, batch_id, file_path, created_at, bronze_status, silver_status, bronze_started_at, bronze_finished_at, silver_started_at, silver_finished_at, bronze_run_duration_seconds, silver_run_duration_seconds, error_msg FROM newest
UNION ALL
SELECT ingestion_id, source_system, file_type, source_url, endpoint, bytes_size, content_hash, batch_id, file_path, created_at, bronze_status, silver_status, bronze_started_at, bronze_finished_at, silver_started_at, silver_finished_at, bronze_run_duration_seconds, silver_run_duration_seconds, error_msg FROM ingest_ledger l
WHERE NOT EXISTS (SELECT 1 FROM newest n WHERE n.ingestion_id = l.ingestion_id)
