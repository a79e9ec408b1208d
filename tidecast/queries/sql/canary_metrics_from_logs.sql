SELECT series_id, track, count(*) AS requests, 1000 * quantile_cont(latency_s, 0.95) AS p95_latency_ms,
       sum(ape_sum) / sum(n_scored) AS mape
FROM $tracked_requests
GROUP BY 1, 2
