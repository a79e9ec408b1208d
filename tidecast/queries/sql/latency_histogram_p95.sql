WITH histograms AS (
    SELECT {series_id: series_id, request_date: ts::DATE} AS key, upper_bound,
           count(*) FILTER (latency_s <= upper_bound) AS n
    FROM $requests, $latency_buckets
    WHERE isfinite(latency_s)
    GROUP BY 1, 2
)
SELECT key.*, n_requests, p95_seconds FROM $p95_of_histograms
