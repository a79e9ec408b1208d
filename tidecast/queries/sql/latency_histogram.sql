SELECT endpoint, bucket_no, upper_bound,
       count(*) FILTER (isfinite(latency_s) AND latency_s <= upper_bound) AS n_at_most,
       coalesce(sum(latency_s) FILTER (isfinite(latency_s)), 0) AS latency_sum,
       coalesce(sum(n_predictions), 0)::BIGINT AS predictions_total
FROM $requests, $latency_buckets
GROUP BY 1, 2, 3
