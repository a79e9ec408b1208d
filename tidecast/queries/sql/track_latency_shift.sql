WITH samples AS (
    SELECT endpoint AS key, track = 'canary' AS is_current, latency_s AS value
    FROM $requests
    WHERE isfinite(latency_s) AND track IN ('stable', 'canary')
)
SELECT key AS endpoint, n_before AS n_stable, n_current AS n_canary, score AS shift_score,
       detected AS shift_detected
FROM $ks_of_samples
