SELECT source_system, endpoint, bronze_status, silver_status, count(*) AS jobs, sum(bytes_size) AS bytes
FROM ingest_ledger GROUP BY ALL
