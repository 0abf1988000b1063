WITH seen AS (SELECT DISTINCT sha256(content) AS h FROM arrivals WHERE content IS NOT NULL),
old AS (
  SELECT * EXCLUDE (hit) REPLACE (
      CASE WHEN hit THEN 'pending' ELSE silver_status END AS silver_status,
      CASE WHEN hit THEN NULL ELSE silver_started_at END AS silver_started_at,
      CASE WHEN hit THEN NULL ELSE silver_finished_at END AS silver_finished_at,
      CASE WHEN hit THEN NULL ELSE silver_run_duration_seconds END AS silver_run_duration_seconds,
      CASE WHEN hit THEN NULL ELSE error_msg END AS error_msg)
  FROM (SELECT *, silver_status = 'failed' AND content_hash IN (SELECT h FROM seen) AS hit FROM ingest_ledger)),
a AS (
  SELECT DISTINCT arrival_id, source_system, endpoint, file_type, source_url, arrived_at,
    sha256(content) AS h, octet_length(content) AS n
  FROM arrivals WHERE content IS NOT NULL),
fresh AS (
  SELECT *, file_type IN ('json', 'csv') AS ok FROM a WHERE h NOT IN (SELECT content_hash FROM ingest_ledger)
  QUALIFY row_number() OVER (PARTITION BY h ORDER BY arrived_at, arrival_id) = 1)
SELECT * FROM old
UNION ALL
SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4)
    || '-' || substr(h, 21, 12),
  source_system, file_type, source_url, endpoint, n, h,
  source_system || '_' || endpoint || '_2026-07-01_' || h || '.' || file_type,
  source_system || '/' || endpoint || '/raw/' || source_system || '_' || endpoint || '_2026-07-01_' || h
    || '.' || file_type,
  TIMESTAMPTZ '2026-07-01 00:00:00+00',
  CASE WHEN ok THEN 'completed' ELSE 'failed' END, 'pending',
  TIMESTAMPTZ '2026-07-01 00:00:00+00',
  CASE WHEN ok THEN TIMESTAMPTZ '2026-07-01 00:00:00+00' END, NULL, NULL,
  CASE WHEN ok THEN 0 END, NULL,
  CASE WHEN NOT ok THEN 'unsupported file type: ' || file_type END
FROM fresh
