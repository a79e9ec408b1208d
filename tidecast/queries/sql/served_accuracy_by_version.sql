WITH forecasts AS (
    SELECT {series_id: series_id, model_version: model_version} AS key, actual AS y, prediction
    FROM $predictions_vs_actuals
)
SELECT key.*, n_rows AS n_predictions, n_scored, mae, rmse, mape FROM $errors_of_forecasts
