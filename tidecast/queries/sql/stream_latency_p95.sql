WITH histograms AS (
    SELECT date_trunc('minute', ts) - to_minutes(back) AS key, upper_bound,
           count(*) FILTER (latency_s <= upper_bound) AS n
    FROM (SELECT *, unnest(range(5)) AS back FROM $requests), $latency_buckets
    WHERE isfinite(latency_s)
    GROUP BY 1, 2
)
SELECT key AS window_start, n_requests, p95_seconds FROM $p95_of_histograms
