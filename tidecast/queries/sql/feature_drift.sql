WITH input AS $points,
samples AS (
    SELECT {series_id: series_id, feature_name: feature.key} AS key, is_current,
           round(feature.value, 6) AS value
    FROM (
        SELECT series_id, pos > n - 90 AS is_current, unnest(map_entries($feature_map)) AS feature
        FROM $features_of_input
        WHERE n - 28 >= 180 AND pos > n - 180
    )
    WHERE feature.key LIKE 'lag%' OR feature.key LIKE 'roll%'
)
SELECT key.*, score AS drift_score, detected AS drift_detected FROM $ks_of_samples
