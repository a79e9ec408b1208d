WITH reports AS (
    SELECT report_id, $json_object_of_body AS doc FROM monitor_files WHERE kind = 'telemetry_state'
), runs AS (
    SELECT report_id, unnest(entries) AS run, generate_subscripts(entries, 1) AS run_no
    FROM (SELECT report_id, json_extract(doc, '$.runs.*') AS entries FROM reports)
), texts AS (
    SELECT report_id, run_no, unnest([-1, 1]) AS sign,
           unnest([run ->> 'started_at', run ->> 'ended_at']) AS ds_text,
           (run -> 'tasks_failed_total')::VARCHAR AS y_text
    FROM runs
), per_run AS (
    SELECT report_id, if(count(ds) = 2, greatest(sum(sign * epoch_us(ds)), 0) / 1e6, NULL) AS seconds,
           trunc(max(y)) AS failures
    FROM $parsed_texts
    GROUP BY report_id, run_no
), locks AS (
    SELECT report_id, doc IS NOT NULL AS is_readable,
           [coalesce(try_cast(json_extract(doc, 'promotion_lock_' || name)::VARCHAR AS DOUBLE), 0)
            FOR name IN ['wait_seconds_sum', 'wait_seconds_count', 'acquired_total', 'timeout_total']] AS v
    FROM reports
)
SELECT report_id, is_readable, v[1] AS wait_seconds_sum, trunc(v[2])::BIGINT AS wait_seconds_count,
       trunc(v[3])::BIGINT AS acquired_total, trunc(v[4])::BIGINT AS timeout_total,
       count(per_run.report_id) AS n_runs, count(seconds) AS n_timed_runs,
       coalesce(sum(seconds), 0) AS duration_seconds_sum,
       coalesce(sum(failures), 0)::BIGINT AS tasks_failed_sum
FROM locks LEFT JOIN per_run USING (report_id)
GROUP BY report_id, is_readable, v
