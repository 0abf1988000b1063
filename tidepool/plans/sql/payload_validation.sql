WITH a AS (SELECT DISTINCT arrival_id, file_type, content, try(decode(content)) AS t FROM arrivals),
c AS (
  SELECT arrival_id,
    CASE WHEN content IS NULL THEN 'missing_bytes'
         WHEN file_type IS DISTINCT FROM 'json' THEN 'unsupported_type'
         WHEN t IS NULL OR NOT json_valid(t) THEN 'bad_json'
         WHEN json_type(t, '$._embedded.events') IS DISTINCT FROM 'ARRAY' THEN 'no_events'
    END AS reason, t
  FROM a),
ids AS (
  SELECT arrival_id, bool_or(json_extract_string(e, '$.id') IS NULL) AS has_null,
    count(e) AS n
  FROM (SELECT arrival_id, json_extract(CAST(t AS JSON), '$._embedded.events[' || pos || ']') AS e
        FROM (SELECT arrival_id, t, unnest(range(CAST(json_array_length(t, '$._embedded.events') AS BIGINT))) AS pos
              FROM c WHERE reason IS NULL))
  GROUP BY arrival_id)
SELECT c.arrival_id,
  CASE WHEN c.reason IS NOT NULL THEN c.reason WHEN coalesce(ids.has_null, false) THEN 'null_id' END AS reason,
  CASE WHEN c.reason IS NULL AND NOT coalesce(ids.has_null, false) THEN CAST(coalesce(ids.n, 0) AS INTEGER) END AS events
FROM c LEFT JOIN ids ON ids.arrival_id = c.arrival_id
