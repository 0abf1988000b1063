SELECT row_id, event_id, 'null_key' AS violation FROM event_staging WHERE event_id IS NULL
UNION ALL
SELECT row_id, event_id, 'duplicate_key' FROM event_staging
WHERE event_id IN (SELECT event_id FROM event_staging WHERE event_id IS NOT NULL
                   GROUP BY event_id HAVING count(*) > 1)
