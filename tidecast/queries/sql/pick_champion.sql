WITH ranked AS $ranked_candidates
SELECT t.training_id, series_id, coalesce(lower(primary_metric), 'rmse') AS metric_name,
       a.model_name AS champion, a.value AS champion_value,
       b.model_name AS challenger, b.value AS challenger_value,
       b.value - a.value AS champion_advantage
FROM training_runs AS t
LEFT JOIN ranked AS a ON a.training_id = t.training_id AND a.place = 1
LEFT JOIN ranked AS b ON b.training_id = t.training_id AND b.place = 2
