-- Each point is followed by a stand-in for the next one, dated a day later.
WITH accepted AS $points_in_time_order,
input AS (
    SELECT series_id, pos, earlier.row_id, earlier.ds + INTERVAL 24 HOUR AS ds, accepted.y
    FROM accepted
    FULL JOIN (SELECT * REPLACE (pos + 1 AS pos) FROM accepted) AS earlier USING (series_id, pos)
), asked AS (
    SELECT *, row_id AS key, $feature_map AS inputs
    FROM $features_of_input JOIN $champion_bundles USING (series_id)
)
SELECT row_id, series_id, ds AS target_ds, bundle_id, prediction
FROM asked LEFT JOIN $tree_sums USING (key)
