WITH applied AS $applied_points,
steps AS (
    SELECT *, max(if(mode = 'replace', step, 0)) OVER (PARTITION BY series_id ORDER BY step) AS since
    FROM (SELECT DISTINCT series_id, request_id, mode, step FROM applied)
), sizes AS (
    SELECT s.request_id, count(DISTINCT a.ds) AS rows_written
    FROM steps AS s JOIN applied AS a ON a.series_id = s.series_id AND a.step BETWEEN s.since AND s.step
    GROUP BY ALL
)
SELECT request_id, series_id, verdict = 'ok' AS accepted, mode, rows_received, rows_written
FROM $validate_ingest_requests LEFT JOIN sizes USING (request_id)
