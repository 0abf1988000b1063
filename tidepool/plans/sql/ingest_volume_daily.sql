WITH d AS (SELECT DISTINCT * FROM arrivals)
SELECT source_system, endpoint, CAST(timezone('UTC', arrived_at) AS DATE) AS day,
  count(*) AS deliveries, count(DISTINCT content) AS contents,
  coalesce(sum(octet_length(content)), 0) AS bytes, count(*) FILTER (WHERE content IS NULL) AS missing
FROM d GROUP BY ALL
