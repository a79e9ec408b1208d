WITH reasons AS (
    SELECT report_id, series_id,
           CASE WHEN coalesce(body, '') = '' THEN 'no_payload'
                WHEN doc IS NULL THEN 'invalid_payload'
                WHEN coalesce((doc -> 'drift_detected')::VARCHAR, 'null')
                     IN ('null', 'false', '0', '0.0', '-0.0', '""', '[]', '{}') THEN 'no_drift'
                ELSE 'data_drift_detected' END AS reason
    FROM (SELECT *, $json_object_of_body AS doc FROM monitor_files WHERE kind = 'drift_output')
)
SELECT report_id, series_id, reason = 'data_drift_detected' AS trigger_retrain, reason FROM reasons
