WITH samples AS (
    SELECT *, lag(predictions_total) OVER (PARTITION BY instance_id, endpoint ORDER BY scraped_at)
               AS previous
    FROM (SELECT DISTINCT * FROM metric_scrapes WHERE predictions_total IS NOT NULL)
)
SELECT date_trunc('minute', scraped_at) AS minute_start, endpoint,
       sum(predictions_total - if(predictions_total < previous, 0, previous))::BIGINT AS predictions,
       predictions / 60 AS per_second, count(DISTINCT instance_id) AS n_instances
FROM samples
WHERE previous IS NOT NULL
GROUP BY 1, 2
