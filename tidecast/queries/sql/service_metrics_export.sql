WITH histogram AS $latency_histogram
SELECT 'forecast_prediction_latency_seconds_bucket' AS metric_name, endpoint, upper_bound,
       n_at_most::DOUBLE AS metric_value
FROM histogram
UNION ALL
SELECT unnest(['forecast_prediction_latency_seconds_count',
               'forecast_prediction_latency_seconds_sum', 'forecast_predictions_total']),
       endpoint, NULL, unnest([n_at_most, latency_sum, predictions_total])
FROM histogram
WHERE bucket_no = 15
