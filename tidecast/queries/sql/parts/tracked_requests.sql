-- Stable and canary requests with the sum and count of their predictions' percentage errors.
SELECT series_id, track, ts::DATE AS request_date, if(isfinite(latency_s), latency_s, NULL) AS latency_s,
       ape_sum, n_scored
FROM $requests
LEFT JOIN (
    SELECT request_id, sum(ape_percent) AS ape_sum, count(ape_percent) AS n_scored
    FROM $predictions_vs_actuals JOIN prediction_logs USING (log_id)
    GROUP BY 1
) USING (request_id)
WHERE track IN ('stable', 'canary')
