WITH audited AS (
    SELECT series_id, created_at::DATE AS log_date,
           CASE WHEN regexp_full_match(model_version, '[0-9]{1,9}') THEN model_version::BIGINT END
               AS served,
           (SELECT max(version) FROM model_bundles AS b
            WHERE b.series_id = l.series_id AND saved_at <= created_at - INTERVAL 60 SECOND) AS due
    FROM prediction_logs AS l
)
SELECT series_id, log_date, count(*) AS n_predictions, count(*) - count(served) AS n_unknown,
       count(*) FILTER (served < due) AS n_stale,
       coalesce(max(due - served) FILTER (served < due), 0) AS max_versions_behind
FROM audited
GROUP BY 1, 2
