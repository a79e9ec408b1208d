SELECT coalesce(sum(wait_seconds) FILTER (isfinite(wait_seconds)), 0) AS wait_seconds_sum,
       count(*) AS wait_seconds_count, count(*) FILTER (acquired) AS acquired_total,
       count(*) FILTER (timed_out) AS timeout_total
FROM (SELECT DISTINCT * FROM run_events WHERE kind = 'lock')
