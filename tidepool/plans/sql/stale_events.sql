WITH pages AS (
  SELECT * EXCLUDE (t), CAST(t AS JSON) AS j FROM (
    SELECT created_at AS seen, file_type, try(decode(content)) AS t
    FROM ingest_ledger l JOIN landed_objects o USING (file_path)
    WHERE bronze_status = 'completed' AND l.endpoint = 'events'
    UNION ALL
    SELECT arrived_at, file_type, try(decode(content)) FROM arrivals WHERE endpoint = 'events')
  WHERE file_type = 'json' AND CASE WHEN json_valid(t) THEN json_type(t, '$._embedded.events') = 'ARRAY' ELSE false END),
good AS (
  SELECT * FROM (SELECT * EXCLUDE (j), list_transform(range(CAST(json_array_length(j, '$._embedded.events') AS BIGINT)), lambda i: json_extract_string(j, '$._embedded.events[' || i || '].id')) AS ids FROM pages)
  WHERE len(list_filter(ids, lambda x: x IS NULL)) = 0),
seen AS (SELECT event_id, max(seen) AS last_seen FROM (SELECT seen, unnest(ids) AS event_id FROM good) GROUP BY event_id)
SELECT event_id, local_date, last_seen FROM silver_event_state LEFT JOIN seen USING (event_id)
WHERE local_date >= DATE '2026-07-01' AND (last_seen IS NULL OR last_seen < TIMESTAMP '2026-06-01 00:00:00')
