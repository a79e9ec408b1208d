WITH runs AS $run_telemetry,
gauges AS (
    SELECT unnest(['run_duration_seconds', 'tasks_success_total', 'tasks_failed_total',
                   'artifacts_created_total', 'model_rmse', 'model_mae', 'model_mape',
                   'forecast_accuracy_percent', 'model_impact_percent']) AS metric_name,
           run_id, 'gauge' AS metric_type, NULL::VARCHAR AS version_label,
           unnest([run_duration_seconds, tasks_success_total, tasks_failed_total,
                   artifacts_created_total, model_rmse, model_mae, model_mape,
                   forecast_accuracy_percent, model_impact_percent]) AS metric_value
    FROM runs
)
SELECT * FROM gauges WHERE metric_value IS NOT NULL
UNION ALL
SELECT 'model_version_promoted', run_id, 'gauge', model_version_promoted, 1
FROM runs
WHERE model_version_promoted NOT IN ('', 'unregistered')
UNION ALL
SELECT 'promotion_lock_'
           || unnest(['wait_seconds_sum', 'wait_seconds_count', 'acquired_total', 'timeout_total']),
       '', unnest(['summary', 'summary', 'counter', 'counter']), NULL,
       unnest([wait_seconds_sum, wait_seconds_count, acquired_total, timeout_total])
FROM $promotion_lock_summary
