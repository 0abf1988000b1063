WITH s AS (
  SELECT * FROM event_staging WHERE event_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY row_id) = 1)
SELECT * FROM silver_event_state
UNION ALL
SELECT event_id, event_name, NULL, event_url, NULL, venue_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
  local_date, local_time, event_datetime, NULL, NULL, NULL, NULL, NULL, status_code, NULL
FROM s WHERE event_id NOT IN (SELECT event_id FROM silver_event_state)
