WITH months AS (SELECT series_id, date_trunc('month', ds)::DATE AS month_start, y FROM $points),
samples AS (
    SELECT {series_id: series_id, month_start: month_start} AS key, true AS is_current, y AS value
    FROM months
    UNION ALL
    SELECT {series_id: series_id, month_start: (month_start + INTERVAL 1 MONTH)::DATE}, false, y
    FROM months
)
SELECT key.*, n_before AS n_previous, n_current, score AS drift_estimate
FROM $ks_of_samples
WHERE score IS NOT NULL
