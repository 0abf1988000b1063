SELECT DISTINCT arrival_id,
  source_system || '/' || endpoint || '/raw/' || source_system || '_' || endpoint || '_2026-07-01_'
    || sha256(content) || '.' || file_type AS file_path
FROM arrivals
WHERE content IS NOT NULL
