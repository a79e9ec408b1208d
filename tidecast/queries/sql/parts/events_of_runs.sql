SELECT *, row_number() OVER (ORDER BY event_time, event_id) AS seq,
       kind = 'task' AND success IS NOT TRUE AS failed
FROM (SELECT DISTINCT * FROM run_events)
WHERE run_id <> '' AND kind IN ('task', 'artifact', 'model_metrics', 'kpi')
