SELECT ingestion_id, 'bronze' AS stage, bronze_started_at AS started_at,
  CAST(floor((epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(bronze_started_at)) / 1000000.0) AS BIGINT) AS age_seconds
FROM ingest_ledger
WHERE bronze_status = 'processing'
  AND (bronze_started_at IS NULL OR bronze_started_at < TIMESTAMPTZ '2026-06-30 23:00:00+00')
UNION ALL
SELECT ingestion_id, 'silver', silver_started_at,
  CAST(floor((epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(silver_started_at)) / 1000000.0) AS BIGINT)
FROM ingest_ledger
WHERE silver_status = 'processing'
  AND (silver_started_at IS NULL OR silver_started_at < TIMESTAMPTZ '2026-06-30 23:00:00+00')
