-- The Kolmogorov-Smirnov statistic per key of a relation `samples` (key, is_current, value).
SELECT key, n_before, n_current,
       max(abs(before * n_current - current * n_before)) / nullif(n_before * n_current, 0) AS score,
       20 * max(abs(before * n_current - current * n_before))
           > 3 * nullif(n_before * n_current, 0) AS detected
FROM (
    SELECT key,
           sum((NOT is_current)::INT) OVER (PARTITION BY key ORDER BY value) AS before,
           sum(is_current::INT) OVER (PARTITION BY key ORDER BY value) AS current,
           sum((NOT is_current)::INT) OVER (PARTITION BY key)::BIGINT AS n_before,
           sum(is_current::INT) OVER (PARTITION BY key)::BIGINT AS n_current
    FROM samples
)
GROUP BY key, n_before, n_current
