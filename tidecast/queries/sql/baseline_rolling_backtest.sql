WITH points AS $points,
origins AS (
    SELECT series_id, pos AS origin, ds AS origin_ds, (n - pos) // 14 AS fold_no,
           list(y) OVER (PARTITION BY series_id ORDER BY pos ROWS 6 PRECEDING) AS week
    FROM points
    QUALIFY pos >= 28 AND pos < n AND (n - pos) % 14 = 0
), forecasts AS (
    SELECT {series_id: p.series_id, fold_no: fold_no,
            model_name: unnest(['last_value', 'weekly_naive', 'rolling_mean']),
            origin_ds: origin_ds} AS key,
           y, unnest([week[7], week[(pos - origin - 1) % 7 + 1], list_avg(week)]) AS prediction
    FROM origins AS o JOIN points AS p ON p.series_id = o.series_id AND (n - pos) // 14 + 1 = fold_no
)
SELECT key.*, mae, rmse, mape FROM $errors_of_forecasts
