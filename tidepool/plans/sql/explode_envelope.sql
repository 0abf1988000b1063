WITH pages AS (
  SELECT file_path, CAST(t AS JSON) AS j
  FROM (SELECT file_path, try(decode(content)) AS t FROM landed_objects
        WHERE content_type = 'application/json')
  WHERE CASE WHEN json_valid(t) THEN json_type(t, '$._embedded.events') = 'ARRAY' ELSE false END),
events AS (
  SELECT file_path, CAST(pos AS INTEGER) AS pos, json_extract(j, '$._embedded.events[' || pos || ']') AS e
  FROM (SELECT file_path, j, unnest(range(CAST(json_array_length(j, '$._embedded.events') AS BIGINT))) AS pos FROM pages))
SELECT file_path, pos,
  json_extract_string(e, '$.id') AS id,
  json_extract_string(e, '$.name') AS name,
  json_extract_string(e, '$.type') AS type,
  json_extract_string(e, '$.url') AS url,
  json_extract_string(e, '$.locale') AS locale
FROM events
