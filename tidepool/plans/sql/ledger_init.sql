SELECT * FROM ingest_ledger
