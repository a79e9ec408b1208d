-- Adds ds and y to a relation `texts` that has ds_text and y_text.
SELECT *,
       CASE WHEN regexp_full_match(trim(ds_text, ' '),
                 '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?')
            THEN try_cast(regexp_replace(trim(ds_text, ' '), 'Z|[+-]\d\d:\d\d', '') AS TIMESTAMP)
                 - to_minutes(coalesce(
                       if(contains(ds_text, '+'), 1, -1)
                       * (60 * try_cast(regexp_extract(ds_text, '[+-](\d\d):(\d\d)', 1) AS INT)
                          + try_cast(regexp_extract(ds_text, '[+-](\d\d):(\d\d)', 2) AS INT)), 0))
       END AS ds,
       CASE WHEN regexp_full_match(trim(y_text, ' '),
                 '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)')
            THEN try_cast(trim(y_text, ' ') AS DOUBLE)
       END AS y,
       coalesce(trim(ds_text, ' '), '') = '' AS ds_is_blank
FROM texts
