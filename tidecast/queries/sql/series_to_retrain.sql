SELECT series_id, ds, arg_min(y, row_id) AS y, report_id
FROM $drift_gate JOIN $latest_reports USING (report_id) JOIN $points USING (series_id)
WHERE trigger_retrain
GROUP BY ALL
