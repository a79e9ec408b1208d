SELECT series_id, ds, y, request_id
FROM $applied_points
QUALIFY step >= max(if(mode = 'replace', step, 0)) OVER (PARTITION BY series_id)
    AND step = max(step) OVER (PARTITION BY series_id, ds)
