SELECT *, true AS dated, json_extract(doc, '$.rows[*]') AS items
FROM (SELECT DISTINCT *, $json_object_of_body AS doc FROM ingest_requests)
