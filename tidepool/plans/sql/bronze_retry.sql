WITH l AS (
  SELECT ingestion_id, file_path, content_hash, silver_status,
    CASE WHEN bronze_status = 'failed' AND endpoint = 'events' THEN 'pending' ELSE bronze_status END AS bronze
  FROM ingest_ledger),
claimed AS (SELECT * FROM l WHERE bronze = 'pending' AND silver_status = 'pending'),
delivered AS (SELECT DISTINCT sha256(content) AS h FROM arrivals WHERE content IS NOT NULL)
SELECT ingestion_id,
  CASE WHEN file_path IN (SELECT file_path FROM landed_objects) OR content_hash IN (SELECT h FROM delivered)
       THEN 'completed' ELSE 'failed' END AS bronze_status,
  file_path NOT IN (SELECT file_path FROM landed_objects) AND content_hash IN (SELECT h FROM delivered) AS stored
FROM claimed
