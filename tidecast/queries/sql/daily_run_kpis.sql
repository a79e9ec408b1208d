SELECT started_at::DATE AS run_date, count(*) AS n_runs, count(ended_at) AS n_ended,
       count(*) FILTER (model_version_promoted NOT IN ('', 'unregistered')) AS n_promoted,
       median(run_duration_seconds) FILTER (ended_at IS NOT NULL) AS median_duration_seconds,
       avg(forecast_accuracy_percent) FILTER (isfinite(forecast_accuracy_percent))
           AS mean_accuracy_percent,
       avg(model_impact_percent) FILTER (isfinite(model_impact_percent)) AS mean_impact_percent
FROM $run_telemetry
GROUP BY 1
