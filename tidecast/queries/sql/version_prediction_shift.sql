WITH served AS (
    SELECT series_id, try_cast(model_version AS INT) AS version, prediction
    FROM prediction_logs
    WHERE isfinite(prediction) AND regexp_full_match(model_version, '[0-9]{1,9}')
), pairs AS (
    SELECT *, lag(version) OVER (PARTITION BY series_id ORDER BY version) AS previous_version
    FROM (SELECT DISTINCT series_id, version FROM served)
    QUALIFY previous_version IS NOT NULL
), samples AS (
    SELECT p AS key, s.version = p.version AS is_current, prediction AS value
    FROM pairs AS p
    JOIN served AS s ON s.series_id = p.series_id AND s.version IN (p.version, p.previous_version)
)
SELECT key.*, n_before AS n_previous, n_current, score AS shift_score, detected AS shift_detected
FROM $ks_of_samples
