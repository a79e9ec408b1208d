-- Stored points at step 0, and the points of each accepted request at its step within the series.
WITH lists AS $ingest_bodies,
steps AS (
    SELECT v.request_id, v.series_id, v.mode,
           row_number() OVER (PARTITION BY v.series_id ORDER BY received_at, v.request_id) AS step
    FROM $validate_ingest_requests AS v JOIN lists USING (request_id)
    WHERE verdict = 'ok'
)
SELECT series_id, ds, y, NULL AS request_id, 'replace' AS mode, 0 AS step FROM $stored_points
UNION ALL
SELECT series_id, ds, arg_min(y, pos), request_id, mode, step
FROM $posted_elements JOIN steps USING (request_id)
GROUP BY ALL
