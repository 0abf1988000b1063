WITH d AS (
  SELECT DISTINCT arrival_id, source_system, arrived_at, sha256(content) AS content_hash
  FROM arrivals WHERE content IS NOT NULL)
SELECT content_hash, count(DISTINCT arrival_id) AS deliveries, count(DISTINCT source_system) AS sources,
  min(arrived_at) AS first_arrived, max(arrived_at) AS last_arrived,
  content_hash IN (SELECT content_hash FROM ingest_ledger) AS registered
FROM d GROUP BY content_hash
