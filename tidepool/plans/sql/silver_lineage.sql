WITH pages AS (
  SELECT * EXCLUDE (t), CAST(t AS JSON) AS j FROM (
    SELECT ingestion_id, batch_id, file_path, created_at, silver_finished_at, file_type, try(decode(content)) AS t
    FROM ingest_ledger l JOIN landed_objects o USING (file_path)
    WHERE silver_status = 'completed' AND l.endpoint = 'events')
  WHERE file_type = 'json' AND CASE WHEN json_valid(t) THEN json_type(t, '$._embedded.events') = 'ARRAY' ELSE false END),
good AS (
  SELECT * FROM (SELECT * EXCLUDE (j), list_transform(range(CAST(json_array_length(j, '$._embedded.events') AS BIGINT)), lambda i: json_extract_string(j, '$._embedded.events[' || i || '].id')) AS ids FROM pages)
  WHERE len(list_filter(ids, lambda x: x IS NULL)) = 0),
writes AS (SELECT * EXCLUDE (ids), unnest(ids) AS event_id, CAST(generate_subscripts(ids, 1) - 1 AS INTEGER) AS pos FROM good),
last AS (
  SELECT * FROM writes QUALIFY row_number() OVER (PARTITION BY event_id
    ORDER BY silver_finished_at DESC NULLS LAST, created_at DESC NULLS LAST, batch_id DESC, pos DESC) = 1)
SELECT s.event_id, ingestion_id, batch_id, file_path, pos FROM silver_event_state s LEFT JOIN last USING (event_id)
