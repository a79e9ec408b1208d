-- The elements of a relation `lists` (request_id, dated, items), parsed and judged.
WITH elements AS (
    SELECT request_id, dated, unnest(items) AS item, generate_subscripts(items, 1) AS pos FROM lists
), texts AS (
    SELECT *, item ->> 'ds' AS ds_text, if(dated, item ->> 'y', item ->> '$') AS y_text FROM elements
)
SELECT request_id, pos, ds, y,
       coalesce(isfinite(y) AND (NOT dated OR (ds IS NOT NULL AND len(json_keys(item)) = 2)), false)
           AS is_valid
FROM $parsed_texts
