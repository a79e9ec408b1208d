WITH samples AS (
    SELECT series_id AS key, pos > n - 90 AS is_current, y AS value
    FROM $points
    WHERE n >= 180 AND pos > n - 180
)
SELECT series_id, n_points, if(n_points < 180, 'insufficient_data', 'ok') AS status,
       score AS drift_score, detected AS drift_detected
FROM $series_readiness LEFT JOIN $ks_of_samples ON key = series_id
