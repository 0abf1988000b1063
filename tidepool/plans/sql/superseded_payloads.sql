WITH pages AS (
  SELECT * EXCLUDE (t), CAST(t AS JSON) AS j FROM (
    SELECT file_path, batch_id, created_at, octet_length(content) AS size, file_type, try(decode(content)) AS t
    FROM ingest_ledger l JOIN landed_objects o USING (file_path)
    WHERE bronze_status = 'completed' AND l.endpoint = 'events')
  WHERE file_type = 'json' AND CASE WHEN json_valid(t) THEN json_type(t, '$._embedded.events') = 'ARRAY' ELSE false END),
good AS (
  SELECT * FROM (SELECT * EXCLUDE (j), list_transform(range(CAST(json_array_length(j, '$._embedded.events') AS BIGINT)), lambda i: json_extract_string(j, '$._embedded.events[' || i || '].id')) AS ids FROM pages)
  WHERE len(list_filter(ids, lambda x: x IS NULL)) = 0),
events AS (SELECT * EXCLUDE (ids), unnest(ids) AS event_id, generate_subscripts(ids, 1) AS pos FROM good),
winners AS (
  SELECT * FROM events QUALIFY row_number() OVER (PARTITION BY event_id
    ORDER BY created_at DESC NULLS LAST, batch_id DESC, pos DESC) = 1)
SELECT DISTINCT file_path, size, len(ids) AS events FROM good WHERE file_path NOT IN (SELECT file_path FROM winners)
