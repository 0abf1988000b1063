WITH o AS (SELECT file_path, try(decode(content)) AS t FROM landed_objects WHERE content_type = 'application/json')
SELECT file_path, coalesce(json_valid(t), false) AS parse_ok,
  CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN list_sort(list_distinct(json_keys(t))) END AS top_keys,
  CASE WHEN json_valid(t) AND json_type(t, '$._embedded.events') = 'ARRAY'
       THEN CAST(json_array_length(t, '$._embedded.events') AS INTEGER) END AS event_count
FROM o
