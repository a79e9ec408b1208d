SELECT series_id, ds, arg_max(y, row_id) AS y
FROM series_points
WHERE ds IS NOT NULL AND NOT isnan(y)
GROUP BY ALL
