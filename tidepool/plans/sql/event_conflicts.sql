WITH jobs AS (
  SELECT ingestion_id, batch_id, file_path, created_at, file_type, source_system FROM ingest_ledger
  WHERE true),
pages AS (
  SELECT jb.*, CAST(t AS JSON) AS j
  FROM (SELECT jb.*, try(decode(o.content)) AS t FROM jobs jb JOIN landed_objects o ON o.file_path = jb.file_path WHERE o.content_type = 'application/json') jb
  WHERE CASE WHEN json_valid(t) THEN json_type(t, '$._embedded.events') = 'ARRAY' ELSE false END),
ev AS (SELECT *, CAST(pos AS INTEGER) AS pos_i, json_extract(j, '$._embedded.events[' || pos || ']') AS e
  FROM (SELECT *, unnest(range(CAST(json_array_length(j, '$._embedded.events') AS BIGINT))) AS pos FROM pages)),
rows AS (
  SELECT ingestion_id, file_path, batch_id, created_at, source_system, pos_i AS pos,
    json_extract_string(e, '$.id') AS event_id,
  json_extract_string(e, '$.name') AS event_name,
  json_extract_string(e, '$.type') AS event_type,
  json_extract_string(e, '$.url') AS event_url,
  json_extract_string(e, '$.locale') AS locale,
  json_extract_string(e, '$._embedded.venues[0].id') AS venue_id,
  json_extract_string(e, '$._embedded.attractions[0].id') AS attraction_id,
  json_extract_string(e, '$.promoter.id') AS promoter_id,
  json_extract_string(e, '$.classifications[0].segment.id') AS segment_id,
  json_extract_string(e, '$.classifications[0].genre.id') AS genre_id,
  json_extract_string(e, '$.classifications[0].subGenre.id') AS subgenre_id,
  json_extract_string(e, '$.classifications[0].type.id') AS type_id,
  json_extract_string(e, '$.classifications[0].subType.id') AS subtype_id,
  CASE WHEN regexp_full_match(json_extract_string(e, '$.dates.start.localDate'), '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(json_extract_string(e, '$.dates.start.localDate'), '%Y-%m-%d') AS DATE) END AS local_date,
  CASE WHEN regexp_full_match(json_extract_string(e, '$.dates.start.localTime'), '([01][0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?') THEN regexp_extract(json_extract_string(e, '$.dates.start.localTime'), '([01][0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?', 1) || ':' || regexp_extract(json_extract_string(e, '$.dates.start.localTime'), '([01][0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?', 2) || ':' || CASE WHEN regexp_extract(json_extract_string(e, '$.dates.start.localTime'), '([01][0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?', 4) = '' THEN '00' ELSE regexp_extract(json_extract_string(e, '$.dates.start.localTime'), '([01][0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?', 4) END END AS local_time,
  CASE WHEN regexp_full_match(json_extract_string(e, '$.dates.start.dateTime'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})') THEN try_strptime(replace(json_extract_string(e, '$.dates.start.dateTime'), 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z') END AS event_datetime,
  coalesce(json_extract_string(e, '$.dates.start.timezone'), json_extract_string(e, '$.dates.timezone')) AS timezone,
  CASE CAST(json_extract(e, '$.dates.start.dateTBD') AS VARCHAR) WHEN 'true' THEN true WHEN 'false' THEN false END AS date_tbd,
  CASE CAST(json_extract(e, '$.dates.start.dateTBA') AS VARCHAR) WHEN 'true' THEN true WHEN 'false' THEN false END AS date_tba,
  CASE CAST(json_extract(e, '$.dates.start.timeTBA') AS VARCHAR) WHEN 'true' THEN true WHEN 'false' THEN false END AS time_tba,
  CASE CAST(json_extract(e, '$.dates.start.noSpecificTime') AS VARCHAR) WHEN 'true' THEN true WHEN 'false' THEN false END AS no_specific_time,
  json_extract_string(e, '$.dates.status.code') AS status_code,
  CASE CAST(json_extract(e, '$.dates.spanMultipleDays') AS VARCHAR) WHEN 'true' THEN true WHEN 'false' THEN false END AS span_multiple_days
  FROM ev WHERE json_extract_string(e, '$.id') IS NOT NULL)
SELECT event_id, count(DISTINCT file_path) AS pages,
  list_sort(list(DISTINCT status_code) FILTER (WHERE status_code IS NOT NULL)) AS status_codes
FROM rows GROUP BY event_id
HAVING count(DISTINCT status_code) >= 2
