WITH counts AS (
    SELECT instance_id, endpoint, scraped_at, upper_bound, latency_buckets[bucket_no] AS n,
           lag(n) OVER (PARTITION BY instance_id, endpoint, bucket_no ORDER BY scraped_at) AS previous
    FROM (SELECT DISTINCT * FROM metric_scrapes), $latency_buckets
    WHERE len(latency_buckets) = 15 AND list_count(latency_buckets) = 15
), increases AS (
    SELECT scraped_at, upper_bound,
           if(bool_or(n < previous) OVER (PARTITION BY instance_id, endpoint, scraped_at),
              n, n - previous) AS increase
    FROM counts
    WHERE previous IS NOT NULL
), histograms AS (
    SELECT date_trunc('minute', scraped_at) - to_minutes(back) AS key, upper_bound,
           sum(increase)::BIGINT AS n
    FROM (SELECT *, unnest(range(5)) AS back FROM increases)
    GROUP BY 1, 2
)
SELECT key AS window_start, n_requests, p95_seconds FROM $p95_of_histograms
