SELECT event_id, event_name, NULL AS event_type, event_url, NULL AS locale, venue_id,
  NULL AS attraction_id, NULL AS promoter_id, NULL AS segment_id, NULL AS genre_id, NULL AS subgenre_id,
  NULL AS type_id, NULL AS subtype_id, local_date, local_time, event_datetime, NULL AS timezone,
  NULL AS date_tbd, NULL AS date_tba, NULL AS time_tba, NULL AS no_specific_time, status_code,
  NULL AS span_multiple_days
FROM event_staging WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY row_id DESC) = 1
