SELECT request_id, s.series_id, coalesce(version::VARCHAR, 'unknown') AS model_version, prediction,
       endpoint, received_at AS created_at
FROM $score_realtime_requests AS s JOIN $routed_requests USING (request_id)
WHERE prediction IS NOT NULL
