WITH per_run AS (
    SELECT task_name, count(*) AS attempts, count(*) FILTER (failed) AS failures,
           arg_max(failed, seq) AS gave_up
    FROM $events_of_runs
    WHERE kind = 'task' AND task_name IS NOT NULL
    GROUP BY task_name, run_id
)
SELECT task_name, count(*) AS n_runs, sum(attempts)::BIGINT AS n_attempts,
       sum(failures)::BIGINT AS n_failures, count(*) FILTER (failures > 0 AND NOT gave_up) AS n_recovered,
       count(*) FILTER (gave_up) AS n_gave_up, n_failures / n_attempts AS failure_rate
FROM per_run
GROUP BY task_name
