WITH points AS $points,
weeks AS (
    SELECT series_id, date_trunc('week', ds)::DATE AS week_start, max(pos) AS seen
    FROM points
    GROUP BY ALL
    HAVING seen >= 180
), samples AS (
    SELECT {series_id: series_id, week_start: week_start} AS key, pos > seen - 90 AS is_current,
           y AS value
    FROM (SELECT *, unnest(generate_series(seen - 179, seen)) AS pos FROM weeks)
    JOIN points USING (series_id, pos)
)
SELECT key.*, score AS drift_score, detected AS drift_detected,
       detected AND NOT lag(detected, 1, false) OVER (PARTITION BY key.series_id ORDER BY key.week_start)
           AS is_onset
FROM $ks_of_samples
