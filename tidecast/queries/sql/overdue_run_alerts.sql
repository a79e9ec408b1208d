WITH own_events AS $events_of_runs,
exhausted AS (
    SELECT run_id FROM own_events
    WHERE failed AND task_name IS NOT NULL
    GROUP BY run_id, task_name
    HAVING count(*) >= 4
), latest AS (
    SELECT run_id, max(event_time) AS last_event_at,
           last(task_name ORDER BY seq) FILTER (failed) AS last_failed_task
    FROM own_events
    GROUP BY run_id
)
SELECT run_id,
       CASE WHEN ended_at IS NULL AND run_id IN (FROM exhausted) THEN 'retries_exhausted'
            WHEN ended_at IS NULL
                 AND (SELECT max(event_time) FROM run_events) > started_at + INTERVAL 2 HOUR THEN 'stalled'
            WHEN ended_at > started_at + INTERVAL 2 HOUR THEN 'overran' END AS alert,
       started_at, last_event_at, last_failed_task
FROM $run_telemetry JOIN latest USING (run_id)
WHERE alert IS NOT NULL
