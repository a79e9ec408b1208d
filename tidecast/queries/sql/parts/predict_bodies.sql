SELECT *, endpoint = 'batch' AS dated,
       CASE endpoint WHEN 'batch' THEN json_extract(doc, '$.rows[*]')
                     WHEN 'realtime' THEN json_extract(doc, '$.latest_values[*]') END AS items
FROM (SELECT DISTINCT *, $json_object_of_body AS doc FROM predict_requests)
