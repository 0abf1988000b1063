WITH pages AS (
  SELECT file_path, CAST(t AS JSON) AS j
  FROM (SELECT file_path, try(decode(content)) AS t FROM landed_objects
        WHERE content_type = 'application/json')
  WHERE CASE WHEN json_valid(t) THEN json_type(t, '$._embedded.events') = 'ARRAY' ELSE false END),
events AS (
  SELECT file_path, CAST(pos AS INTEGER) AS pos, json_extract(j, '$._embedded.events[' || pos || ']') AS e
  FROM (SELECT file_path, j, unnest(range(CAST(json_array_length(j, '$._embedded.events') AS BIGINT))) AS pos FROM pages))
SELECT file_path, pos,
  CASE WHEN regexp_full_match(json_extract_string(e, '$.dates.start.localDate'), '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(json_extract_string(e, '$.dates.start.localDate'), '%Y-%m-%d') AS DATE) END AS local_date,
  CASE WHEN regexp_full_match(json_extract_string(e, '$.dates.start.localTime'), '([01][0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?') THEN regexp_extract(json_extract_string(e, '$.dates.start.localTime'), '([01][0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?', 1) || ':' || regexp_extract(json_extract_string(e, '$.dates.start.localTime'), '([01][0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?', 2) || ':' || CASE WHEN regexp_extract(json_extract_string(e, '$.dates.start.localTime'), '([01][0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?', 4) = '' THEN '00' ELSE regexp_extract(json_extract_string(e, '$.dates.start.localTime'), '([01][0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?', 4) END END AS local_time,
  CASE WHEN regexp_full_match(json_extract_string(e, '$.dates.start.dateTime'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})') THEN try_strptime(replace(json_extract_string(e, '$.dates.start.dateTime'), 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z') END AS event_datetime
FROM events
