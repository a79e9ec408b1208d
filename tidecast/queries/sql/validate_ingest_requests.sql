WITH lists AS $ingest_bodies,
judged AS (
    SELECT *,
           CASE WHEN doc IS NULL THEN 'bad_json'
                WHEN NOT list_has_all(['mode', 'rows'], json_keys(doc)) THEN 'extra_field'
                WHEN list_contains(json_keys(doc), 'mode')
                     AND coalesce(doc ->> 'mode', '') NOT IN ('merge', 'replace') THEN 'bad_mode'
                WHEN len(items) NOT BETWEEN 1 AND 50000 THEN 'bad_length'
                WHEN request_id IN (SELECT request_id FROM $posted_elements WHERE NOT is_valid)
                     THEN 'bad_row'
                ELSE 'ok' END AS verdict
    FROM lists
)
SELECT request_id, series_id, verdict,
       if(verdict = 'ok', coalesce(doc ->> 'mode', 'merge'), NULL) AS mode,
       if(verdict = 'ok', len(items), NULL) AS rows_received
FROM judged
