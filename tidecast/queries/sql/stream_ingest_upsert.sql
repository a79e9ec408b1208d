SELECT * FROM $ingest_api_upsert
