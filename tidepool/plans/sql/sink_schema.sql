SELECT 0 AS position, 'event_id' AS column_name, 'string' AS data_type, 'TEXT' AS sink_type, true AS is_key, count(*) FILTER (WHERE event_id IS NULL) AS nulls FROM silver_event_state
UNION ALL
SELECT 1 AS position, 'event_name' AS column_name, 'string' AS data_type, 'TEXT' AS sink_type, false AS is_key, count(*) FILTER (WHERE event_name IS NULL) AS nulls FROM silver_event_state
UNION ALL
SELECT 2 AS position, 'event_type' AS column_name, 'string' AS data_type, 'TEXT' AS sink_type, false AS is_key, count(*) FILTER (WHERE event_type IS NULL) AS nulls FROM silver_event_state
UNION ALL
SELECT 3 AS position, 'event_url' AS column_name, 'string' AS data_type, 'TEXT' AS sink_type, false AS is_key, count(*) FILTER (WHERE event_url IS NULL) AS nulls FROM silver_event_state
UNION ALL
SELECT 4 AS position, 'locale' AS column_name, 'string' AS data_type, 'TEXT' AS sink_type, false AS is_key, count(*) FILTER (WHERE locale IS NULL) AS nulls FROM silver_event_state
UNION ALL
SELECT 5 AS position, 'venue_id' AS column_name, 'string' AS data_type, 'TEXT' AS sink_type, false AS is_key, count(*) FILTER (WHERE venue_id IS NULL) AS nulls FROM silver_event_state
UNION ALL
SELECT 6 AS position, 'attraction_id' AS column_name, 'string' AS data_type, 'TEXT' AS sink_type, false AS is_key, count(*) FILTER (WHERE attraction_id IS NULL) AS nulls FROM silver_event_state
UNION ALL
SELECT 7 AS position, 'promoter_id' AS column_name, 'string' AS data_type, 'TEXT' AS sink_type, false AS is_key, count(*) FILTER (WHERE promoter_id IS NULL) AS nulls FROM silver_event_state
UNION ALL
SELECT 8 AS position, 'segment_id' AS column_name, 'string' AS data_type, 'TEXT' AS sink_type, false AS is_key, count(*) FILTER (WHERE segment_id IS NULL) AS nulls FROM silver_event_state
UNION ALL
SELECT 9 AS position, 'genre_id' AS column_name, 'string' AS data_type, 'TEXT' AS sink_type, false AS is_key, count(*) FILTER (WHERE genre_id IS NULL) AS nulls FROM silver_event_state
UNION ALL
SELECT 10 AS position, 'subgenre_id' AS column_name, 'string' AS data_type, 'TEXT' AS sink_type, false AS is_key, count(*) FILTER (WHERE subgenre_id IS NULL) AS nulls FROM silver_event_state
UNION ALL
SELECT 11 AS position, 'type_id' AS column_name, 'string' AS data_type, 'TEXT' AS sink_type, false AS is_key, count(*) FILTER (WHERE type_id IS NULL) AS nulls FROM silver_event_state
UNION ALL
SELECT 12 AS position, 'subtype_id' AS column_name, 'string' AS data_type, 'TEXT' AS sink_type, false AS is_key, count(*) FILTER (WHERE subtype_id IS NULL) AS nulls FROM silver_event_state
UNION ALL
SELECT 13 AS position, 'local_date' AS column_name, 'date' AS data_type, 'DATE' AS sink_type, false AS is_key, count(*) FILTER (WHERE local_date IS NULL) AS nulls FROM silver_event_state
UNION ALL
SELECT 14 AS position, 'local_time' AS column_name, 'string' AS data_type, 'TIME' AS sink_type, false AS is_key, count(*) FILTER (WHERE local_time IS NULL) AS nulls FROM silver_event_state
UNION ALL
SELECT 15 AS position, 'event_datetime' AS column_name, 'timestamp' AS data_type, 'TIMESTAMPTZ' AS sink_type, false AS is_key, count(*) FILTER (WHERE event_datetime IS NULL) AS nulls FROM silver_event_state
UNION ALL
SELECT 16 AS position, 'timezone' AS column_name, 'string' AS data_type, 'TEXT' AS sink_type, false AS is_key, count(*) FILTER (WHERE timezone IS NULL) AS nulls FROM silver_event_state
UNION ALL
SELECT 17 AS position, 'date_tbd' AS column_name, 'boolean' AS data_type, 'BOOLEAN' AS sink_type, false AS is_key, count(*) FILTER (WHERE date_tbd IS NULL) AS nulls FROM silver_event_state
UNION ALL
SELECT 18 AS position, 'date_tba' AS column_name, 'boolean' AS data_type, 'BOOLEAN' AS sink_type, false AS is_key, count(*) FILTER (WHERE date_tba IS NULL) AS nulls FROM silver_event_state
UNION ALL
SELECT 19 AS position, 'time_tba' AS column_name, 'boolean' AS data_type, 'BOOLEAN' AS sink_type, false AS is_key, count(*) FILTER (WHERE time_tba IS NULL) AS nulls FROM silver_event_state
UNION ALL
SELECT 20 AS position, 'no_specific_time' AS column_name, 'boolean' AS data_type, 'BOOLEAN' AS sink_type, false AS is_key, count(*) FILTER (WHERE no_specific_time IS NULL) AS nulls FROM silver_event_state
UNION ALL
SELECT 21 AS position, 'status_code' AS column_name, 'string' AS data_type, 'TEXT' AS sink_type, false AS is_key, count(*) FILTER (WHERE status_code IS NULL) AS nulls FROM silver_event_state
UNION ALL
SELECT 22 AS position, 'span_multiple_days' AS column_name, 'boolean' AS data_type, 'BOOLEAN' AS sink_type, false AS is_key, count(*) FILTER (WHERE span_multiple_days IS NULL) AS nulls FROM silver_event_state
