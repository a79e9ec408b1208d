WITH routed AS (FROM $routed_requests WHERE endpoint = 'realtime'),
lists AS $predict_bodies,
input AS (
    SELECT request_id AS series_id, pos, received_at::DATE - (n_values - pos)::INT AS ds, y,
           bundle_id, n_values
    FROM $posted_elements JOIN routed USING (request_id)
    WHERE verdict = 'ok' AND bundle_id IS NOT NULL
), asked AS (
    SELECT series_id AS key, bundle_id, y, $feature_map AS inputs
    FROM $features_of_input
    WHERE pos = n_values
)
SELECT request_id, series_id,
       CASE WHEN verdict <> 'ok' THEN 'rejected' WHEN routed.bundle_id IS NULL THEN 'no_model'
            ELSE 'ok' END AS status,
       routed.bundle_id, if(kind = 'seasonal', y, prediction) AS prediction
FROM routed LEFT JOIN asked ON key = request_id LEFT JOIN $tree_sums USING (key)
