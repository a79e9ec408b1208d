WITH decisions AS (
    SELECT *, count(*) OVER (PARTITION BY series_id) AS n_reports,
           count(*) FILTER (decision = 'rollback') OVER (PARTITION BY series_id) AS n_rollbacks
    FROM $canary_gate
)
SELECT series_id, report_id, decision, reason, n_reports, n_rollbacks
FROM decisions JOIN $latest_reports USING (report_id)
