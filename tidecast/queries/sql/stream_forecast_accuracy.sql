WITH forecasts AS (
    SELECT {series_id: series_id, target_date: ds::DATE} AS key, actual AS y, prediction
    FROM $predictions_vs_actuals
    WHERE residual IS NOT NULL
)
SELECT key.*, n_scored, mae, rmse, mape, greatest(100 - mape, 0) AS accuracy_percent
FROM $errors_of_forecasts
