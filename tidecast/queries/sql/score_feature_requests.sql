WITH bodies AS (FROM $predict_bodies WHERE endpoint = 'registry'),
numbers AS (
    SELECT request_id, map(list(name), list((doc -> name)::DOUBLE)) AS inputs
    FROM (SELECT request_id, doc, unnest(json_keys(doc)) AS name FROM bodies)
    WHERE json_type(doc -> name) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
    GROUP BY request_id
), routed AS (
    SELECT request_id, bodies.series_id, bundle_id, inputs,
           CASE WHEN doc IS NULL THEN 'rejected'
                WHEN bundle_id IS NULL THEN 'no_model'
                WHEN NOT list_has_all(coalesce(map_keys(inputs), []), feature_cols) THEN 'bad_features'
                ELSE 'ok' END AS status
    FROM bodies
    LEFT JOIN numbers USING (request_id)
    LEFT JOIN $resolve_serving_models USING (series_id)
    LEFT JOIN model_bundles ON bundle_id = production_bundle_id
), asked AS (SELECT request_id AS key, bundle_id, inputs FROM routed WHERE status = 'ok')
SELECT request_id, series_id, status, bundle_id, prediction
FROM routed LEFT JOIN $tree_sums ON key = request_id
