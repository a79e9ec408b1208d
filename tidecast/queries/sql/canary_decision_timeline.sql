WITH tracked AS $tracked_requests,
tracks AS (
    SELECT {series_id: series_id, gate_date: gate_date} AS key, track, count(*) AS requests,
           1000 * quantile_cont(latency_s, 0.95) AS p95_latency_ms, sum(ape_sum) / sum(n_scored) AS mape
    FROM (SELECT DISTINCT series_id, request_date AS gate_date FROM tracked) JOIN tracked USING (series_id)
    WHERE request_date <= gate_date
    GROUP BY 1, 2
)
SELECT key.*, * EXCLUDE (key),
       coalesce(decision <> lag(decision) OVER (PARTITION BY key.series_id ORDER BY key.gate_date), false)
           AS is_change
FROM $decisions_of_tracks
