SELECT run_id, min(event_time) AS started_at,
       max(event_time) FILTER (kind = 'task' AND success AND task_name = 'apply_canary_action')
           AS ended_at,
       coalesce((epoch_us(ended_at) - epoch_us(started_at)) / 1e6, 0) AS run_duration_seconds,
       count(*) FILTER (kind = 'task' AND success) AS tasks_success_total,
       count(*) FILTER (failed) AS tasks_failed_total,
       coalesce(sum(coalesce(artifact_count, 1)) FILTER (kind = 'artifact'), 0)::BIGINT
           AS artifacts_created_total,
       last(rmse ORDER BY seq) FILTER (kind = 'model_metrics') AS model_rmse,
       last(mae ORDER BY seq) FILTER (kind = 'model_metrics') AS model_mae,
       last(mape ORDER BY seq) FILTER (kind = 'model_metrics') AS model_mape,
       last(CASE WHEN kind = 'kpi' THEN accuracy_percent
                 WHEN NOT isnan(mape) THEN greatest(100 - mape, 0) END ORDER BY seq)
           FILTER (kind IN ('model_metrics', 'kpi')) AS forecast_accuracy_percent,
       last(impact_percent ORDER BY seq) FILTER (kind = 'kpi') AS model_impact_percent,
       last(model_version ORDER BY seq) FILTER (kind = 'model_metrics') AS model_version_promoted
FROM $events_of_runs
GROUP BY run_id
