WITH days AS (
    SELECT series_id, ds::DATE::TIMESTAMP AS ds, count(*) AS n_points, arg_max(y, pos) AS y
    FROM $points
    GROUP BY 1, 2
), calendar AS (
    SELECT series_id, unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY)) AS ds
    FROM days
    GROUP BY series_id
)
SELECT series_id, ds, coalesce(n_points, 0) AS n_points, y,
       last_value(y IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY ds) AS y_filled
FROM calendar LEFT JOIN days USING (series_id, ds)
