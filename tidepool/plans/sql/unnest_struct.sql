WITH pages AS (
  SELECT file_path, CAST(t AS JSON) AS j
  FROM (SELECT file_path, try(decode(content)) AS t FROM landed_objects
        WHERE content_type = 'application/json')
  WHERE CASE WHEN json_valid(t) THEN json_type(t, '$._embedded.events') = 'ARRAY' ELSE false END),
events AS (
  SELECT file_path, CAST(pos AS INTEGER) AS pos, json_extract(j, '$._embedded.events[' || pos || ']') AS e
  FROM (SELECT file_path, j, unnest(range(CAST(json_array_length(j, '$._embedded.events') AS BIGINT))) AS pos FROM pages))
SELECT file_path, pos,
  json_extract_string(e, '$.dates.start.localDate') AS localDate,
  json_extract_string(e, '$.dates.start.localTime') AS localTime,
  json_extract_string(e, '$.dates.start.dateTime') AS dateTime,
  coalesce(json_extract_string(e, '$.dates.start.timezone'), json_extract_string(e, '$.dates.timezone')) AS timezone,
  json_extract_string(e, '$.dates.start.dateTBD') AS dateTBD,
  json_extract_string(e, '$.dates.start.dateTBA') AS dateTBA,
  json_extract_string(e, '$.dates.start.timeTBA') AS timeTBA,
  json_extract_string(e, '$.dates.start.noSpecificTime') AS noSpecificTime,
  json_extract_string(e, '$.dates.status.code') AS code,
  json_extract_string(e, '$.dates.spanMultipleDays') AS spanMultipleDays
FROM events
