WITH actuals AS (SELECT series_id, ds, arg_max(y, row_id) AS actual FROM $points GROUP BY ALL),
logs AS (SELECT * REPLACE (if(isfinite(prediction), prediction, NULL) AS prediction) FROM prediction_logs)
SELECT log_id, series_id, ds, model_version, prediction, actual, actual - prediction AS residual,
       100 * abs(residual / if(actual = 0, 1e-9, actual)) AS ape_percent
FROM logs LEFT JOIN actuals USING (series_id, ds)
