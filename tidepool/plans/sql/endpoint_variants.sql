WITH d AS (SELECT endpoint, count(DISTINCT arrival_id) AS deliveries FROM arrivals GROUP BY endpoint),
j AS (SELECT endpoint, count(*) AS jobs FROM ingest_ledger GROUP BY endpoint),
s AS (
  SELECT coalesce(d.endpoint, j.endpoint) AS endpoint, coalesce(d.deliveries, 0) AS deliveries,
    coalesce(j.jobs, 0) AS jobs
  FROM d FULL OUTER JOIN j ON d.endpoint = j.endpoint)
SELECT lower(trim(endpoint)) AS normalized, endpoint, deliveries, jobs
FROM s
WHERE lower(trim(endpoint)) IN (
  SELECT lower(trim(endpoint)) FROM s GROUP BY lower(trim(endpoint)) HAVING count(*) > 1)
