SELECT DISTINCT arrival_id, sha256(content) AS content_hash, octet_length(content) AS bytes_size
FROM arrivals
