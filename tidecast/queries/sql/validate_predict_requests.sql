WITH lists AS $predict_bodies,
judged AS (
    SELECT *,
           CASE WHEN doc IS NULL THEN 'bad_json'
                WHEN endpoint NOT IN ('realtime', 'batch') THEN 'ok'
                WHEN NOT list_has_all([if(dated, 'rows', 'latest_values')], json_keys(doc))
                     THEN 'extra_field'
                WHEN len(items) NOT BETWEEN if(dated, 35, 30) AND if(dated, 20000, 10000)
                     THEN 'bad_length'
                WHEN request_id IN (SELECT request_id FROM $posted_elements WHERE NOT is_valid)
                     THEN 'bad_row'
                ELSE 'ok' END AS verdict
    FROM lists
)
SELECT request_id, endpoint, verdict, if(verdict = 'ok', len(items), NULL) AS n_values FROM judged
