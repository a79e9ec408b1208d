-- Scoring requests with their verdict and the bundle in service when they were received.
SELECT r.request_id, r.series_id, r.endpoint, r.received_at, verdict, n_values, bundle_id, kind, version
FROM (SELECT DISTINCT * FROM predict_requests) AS r
JOIN $validate_predict_requests USING (request_id)
LEFT JOIN model_bundles AS b ON b.series_id = r.series_id AND saved_at <= received_at
QUALIFY row_number() OVER (PARTITION BY r.request_id ORDER BY saved_at DESC, bundle_id DESC) = 1
