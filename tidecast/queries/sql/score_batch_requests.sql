WITH lists AS $predict_bodies,
posted AS (
    SELECT *, [request_id, pos] AS key
    FROM $posted_elements JOIN $routed_requests USING (request_id)
    WHERE endpoint = 'batch' AND verdict = 'ok' AND bundle_id IS NOT NULL
), input AS (SELECT request_id AS series_id, pos, ds, y, key, bundle_id FROM posted),
asked AS (SELECT key, bundle_id, $feature_map AS inputs FROM $features_of_input)
SELECT request_id, pos AS row_pos, series_id, bundle_id, ds,
       if(kind = 'seasonal', y, prediction) AS prediction
FROM posted LEFT JOIN $tree_sums USING (key)
WHERE kind = 'seasonal' OR pos > 28
