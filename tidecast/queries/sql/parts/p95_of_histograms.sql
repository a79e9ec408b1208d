-- The 95th percentile per key of a relation `histograms` (key, upper_bound, n).
SELECT key, total::BIGINT AS n_requests,
       if(isinf(upper_bound), 10,
          lower + (upper_bound - lower) * (0.95 * total - below) / (n - below)) AS p95_seconds
FROM (
    SELECT *, lag(upper_bound, 1, 0) OVER w AS lower, lag(n, 1, 0) OVER w AS below,
           arg_max(n, upper_bound) OVER (PARTITION BY key) AS total
    FROM histograms
    WINDOW w AS (PARTITION BY key ORDER BY upper_bound)
)
WHERE n >= 0.95 * total AND total > 0
QUALIFY row_number() OVER (PARTITION BY key ORDER BY upper_bound) = 1
