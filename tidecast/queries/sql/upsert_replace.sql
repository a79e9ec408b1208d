WITH incoming AS $ingest_table_source
SELECT *, 'incoming' AS origin FROM incoming
UNION ALL
SELECT *, 'stored' FROM $stored_points WHERE series_id NOT IN (SELECT series_id FROM incoming)
