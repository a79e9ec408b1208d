WITH input AS (
    SELECT 0 AS series_id, row_number() OVER (ORDER BY ds) AS pos, ds, sum(y) AS y
    FROM $points
    GROUP BY ds
)
SELECT * EXCLUDE (series_id, pos) FROM $features_of_input
