WITH r AS (SELECT * FROM fetch_replies WHERE attempt BETWEEN 1 AND 3),
stop AS (
  SELECT request_id, min(attempt) AS stop FROM r
  WHERE transport_error IS NULL AND http_status BETWEEN 200 AND 299 GROUP BY request_id),
o AS (
  SELECT q.request_id, q.source_system, q.endpoint, coalesce(s.stop, 3) AS attempts, s.stop
  FROM fetch_requests q LEFT JOIN stop s ON s.request_id = q.request_id),
ok AS (
  SELECT o.*, coalesce(o.stop IS NOT NULL AND json_valid(decode(r.body)), false) AS ok
  FROM o LEFT JOIN r ON r.request_id = o.request_id AND r.attempt = o.stop),
f AS (
  SELECT r.request_id,
    count(*) FILTER (WHERE r.transport_error IS NOT NULL) AS te,
    count(*) FILTER (WHERE r.transport_error IS NULL
                      AND NOT coalesce(r.http_status BETWEEN 200 AND 299, false)) AS he
  FROM r JOIN o ON o.request_id = r.request_id WHERE r.attempt <= o.attempts GROUP BY r.request_id)
SELECT source_system, endpoint, count(*) AS requests, count(*) FILTER (WHERE ok) AS succeeded,
  count(*) FILTER (WHERE NOT ok) AS failed, sum(attempts) AS attempts,
  coalesce(sum(te), 0) AS transport_errors, coalesce(sum(he), 0) AS http_errors,
  sum(attempts) / count(*) AS mean_attempts
FROM ok LEFT JOIN f ON f.request_id = ok.request_id GROUP BY ALL
