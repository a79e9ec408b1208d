WITH texts AS (SELECT arrival_seq, series_id, ds AS ds_text, y AS y_text FROM source_rows)
SELECT arrival_seq, series_id, ds, y,
       CASE WHEN ds_is_blank THEN 'missing_ds'
            WHEN ds IS NULL THEN 'bad_ds'
            WHEN y IS NULL THEN 'bad_y'
            WHEN count(y) OVER (PARTITION BY series_id, ds ORDER BY arrival_seq) > 1 THEN 'duplicate'
            ELSE 'kept' END AS verdict
FROM $parsed_texts
