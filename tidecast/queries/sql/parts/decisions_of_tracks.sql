-- The gate's decision per key of a relation `tracks` (key, track, requests, p95_latency_ms, mape).
WITH deltas AS (
    SELECT key, s.requests IS NULL OR c.requests IS NULL AS lacks_track,
           coalesce(c.requests, 0) AS canary_requests,
           if(s.mape = 0, 0 * c.mape, (c.mape - s.mape) / s.mape) AS error_delta,
           if(s.p95_latency_ms = 0, 0 * c.p95_latency_ms,
              (c.p95_latency_ms - s.p95_latency_ms) / s.p95_latency_ms) AS latency_delta
    FROM (FROM tracks WHERE track = 'stable') AS s
    FULL JOIN (FROM tracks WHERE track = 'canary') AS c USING (key)
), reasons AS (
    SELECT *, CASE WHEN lacks_track THEN 'missing_track'
                   WHEN canary_requests < 100 THEN 'insufficient_traffic'
                   WHEN error_delta IS NULL OR latency_delta IS NULL THEN 'missing_metric'
                   WHEN error_delta > 0.1 THEN 'error_regression'
                   WHEN latency_delta > 0.2 THEN 'latency_regression'
                   ELSE 'canary_healthy' END AS reason
    FROM deltas
)
SELECT key, canary_requests, error_delta, latency_delta, $decision_of_reason AS decision, reason
FROM reasons
