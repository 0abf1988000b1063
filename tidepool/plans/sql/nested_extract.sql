WITH pages AS (
  SELECT file_path, CAST(t AS JSON) AS j
  FROM (SELECT file_path, try(decode(content)) AS t FROM landed_objects
        WHERE content_type = 'application/json')
  WHERE CASE WHEN json_valid(t) THEN json_type(t, '$._embedded.events') = 'ARRAY' ELSE false END),
events AS (
  SELECT file_path, CAST(pos AS INTEGER) AS pos, json_extract(j, '$._embedded.events[' || pos || ']') AS e
  FROM (SELECT file_path, j, unnest(range(CAST(json_array_length(j, '$._embedded.events') AS BIGINT))) AS pos FROM pages))
SELECT file_path, pos,
  json_extract_string(e, '$._embedded.venues[0].id') AS venue_id,
  json_extract_string(e, '$._embedded.attractions[0].id') AS attraction_id,
  json_extract_string(e, '$.promoter.id') AS promoter_id,
  json_extract_string(e, '$.classifications[0].segment.id') AS segment_id,
  json_extract_string(e, '$.classifications[0].genre.id') AS genre_id,
  json_extract_string(e, '$.classifications[0].subGenre.id') AS subgenre_id,
  json_extract_string(e, '$.classifications[0].type.id') AS type_id,
  json_extract_string(e, '$.classifications[0].subType.id') AS subtype_id
FROM events
