SELECT date_trunc('minute', ts) AS minute_start, endpoint, count(*) AS n_requests,
       coalesce(sum(n_predictions), 0)::BIGINT AS predictions, predictions / 60 AS per_second
FROM $requests
GROUP BY 1, 2
