SELECT ingestion_id, content_hash, silver_status = 'failed' AS requeue,
  bronze_status = 'completed' AND silver_status <> 'completed' AS run_silver
FROM ingest_ledger
WHERE content_hash IN (SELECT sha256(content) FROM arrivals WHERE content IS NOT NULL)
