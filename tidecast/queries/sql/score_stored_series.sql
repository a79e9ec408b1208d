WITH asked AS (
    SELECT *, row_id AS key, $feature_map AS inputs
    FROM $create_features JOIN $champion_bundles USING (series_id)
)
SELECT row_id, series_id, ds, y, bundle_id, prediction FROM asked LEFT JOIN $tree_sums USING (key)
