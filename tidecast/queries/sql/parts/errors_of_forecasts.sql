-- Error metrics per key of a relation `forecasts` (key, y, prediction).
SELECT key, count(y - prediction) AS n_scored, count(*) AS n_rows,
       avg(abs(y - prediction)) AS mae,
       sqrt(avg((y - prediction) ** 2)) AS rmse,
       avg(100 * abs((y - prediction) / if(y = 0, 1e-9, y))) AS mape
FROM forecasts
GROUP BY key
