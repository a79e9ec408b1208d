SELECT series_id, step_no, ds + to_hours(24 * step_no) AS ds, y AS prediction
FROM (SELECT *, unnest(range(1, 15)) AS step_no FROM $points WHERE pos = n)
