WITH s AS (
  SELECT * FROM event_staging WHERE event_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY row_id DESC) = 1)
SELECT coalesce(s.event_id, t.event_id) AS event_id,
  CASE WHEN s.event_id IS NOT NULL THEN s.event_name ELSE t.event_name END AS event_name,
  t.event_type,
  CASE WHEN s.event_id IS NOT NULL THEN s.event_url ELSE t.event_url END AS event_url,
  t.locale,
  CASE WHEN s.event_id IS NOT NULL THEN s.venue_id ELSE t.venue_id END AS venue_id,
  t.attraction_id, t.promoter_id, t.segment_id, t.genre_id, t.subgenre_id, t.type_id, t.subtype_id,
  CASE WHEN s.event_id IS NOT NULL THEN s.local_date ELSE t.local_date END AS local_date,
  CASE WHEN s.event_id IS NOT NULL THEN s.local_time ELSE t.local_time END AS local_time,
  CASE WHEN s.event_id IS NOT NULL THEN s.event_datetime ELSE t.event_datetime END AS event_datetime,
  t.timezone, t.date_tbd, t.date_tba, t.time_tba, t.no_specific_time,
  CASE WHEN s.event_id IS NOT NULL THEN s.status_code ELSE t.status_code END AS status_code,
  t.span_multiple_days
FROM silver_event_state t FULL OUTER JOIN s ON s.event_id = t.event_id
