WITH reports AS (SELECT *, $json_object_of_body AS doc FROM monitor_files WHERE kind = 'canary_metrics'),
texts AS (
    SELECT report_id, path, NULL::VARCHAR AS ds_text, doc ->> ('$.' || path) AS y_text
    FROM (SELECT *, unnest(['canary.mape', 'canary.p95_latency_ms', 'canary.requests',
                            'stable.mape', 'stable.p95_latency_ms']) AS path FROM reports)
), numbers AS (
    SELECT report_id, list(y ORDER BY path) AS v
    FROM $parsed_texts
    WHERE isfinite(y)
    GROUP BY 1
    HAVING count(*) = 5
), measures AS (
    SELECT report_id, if(v[4] = 0, 0, (v[1] - v[4]) / v[4]) AS error_change,
           if(v[5] = 0, 0, (v[2] - v[5]) / v[5]) AS latency_change,
           trunc(v[3])::BIGINT AS canary_requests, greatest(100 - v[1], 0) AS accuracy
    FROM numbers
), reasons AS (
    SELECT *, CASE WHEN canary_requests IS NULL THEN 'invalid_report'
                   WHEN canary_requests < 100 THEN 'insufficient_traffic'
                   WHEN error_change > 0.1 THEN 'error_regression'
                   WHEN latency_change > 0.2 THEN 'latency_regression'
                   ELSE 'canary_healthy' END AS reason
    FROM reports LEFT JOIN measures USING (report_id)
)
SELECT report_id, series_id, $decision_of_reason AS decision, reason,
       round(error_change, 4) AS error_delta, round(latency_change, 4) AS latency_delta,
       canary_requests, round(accuracy, 4) AS forecast_accuracy_percent,
       round(-100 * error_change, 4) AS model_impact_percent
FROM reasons
