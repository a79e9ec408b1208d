WITH tracks AS (SELECT series_id AS key, * FROM $canary_metrics_from_logs)
SELECT key AS series_id, * EXCLUDE (key) FROM $decisions_of_tracks
