WITH input AS $points,
forecasts AS (
    SELECT {series_id: series_id,
            model_name: unnest(['last_value', 'weekly_naive', 'rolling_mean']),
            listed: unnest([1, 2, 3])} AS key,
           y, unnest([lag_1, lag_7, roll_mean_7]) AS prediction
    FROM $features_of_input
    WHERE n >= 43 AND pos > n - 14
)
SELECT key.series_id, key.model_name, mae, rmse, mape,
       ['champion', 'challenger', 'other'][
           row_number() OVER (PARTITION BY key.series_id ORDER BY round(rmse, 6), key.listed)
       ] AS model_role
FROM $errors_of_forecasts
