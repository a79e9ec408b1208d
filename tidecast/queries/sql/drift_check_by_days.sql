WITH samples AS (
    SELECT series_id AS key, ds > last_ds - INTERVAL 90 DAY AS is_current, y AS value
    FROM (SELECT *, max(ds) OVER (PARTITION BY series_id) AS last_ds FROM $points)
    WHERE ds > last_ds - INTERVAL 180 DAY
)
SELECT key AS series_id, n_before AS n_reference, n_current, score AS drift_score,
       detected AS drift_detected
FROM $ks_of_samples
