WITH entries AS (
    SELECT training_id, coalesce(lower(primary_metric), 'rmse') AS metric_name,
           unnest(candidates) AS c, generate_subscripts(candidates, 1) AS listed
    FROM training_runs
), valued AS (
    SELECT *, CASE metric_name WHEN 'mae' THEN c.mae WHEN 'mape' THEN c.mape ELSE c.rmse END AS value
    FROM entries
)
SELECT training_id, metric_name, lower(trim(c.model_name, ' ')) AS model_name, value, c.mape,
       row_number() OVER (
           PARTITION BY training_id
           ORDER BY if(metric_name IN ('rmse', 'mae', 'mape'), value, -value), listed) AS place
FROM valued
WHERE c.model_name IS NOT NULL AND isfinite(value)
