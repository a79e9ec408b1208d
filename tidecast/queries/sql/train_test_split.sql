SELECT row_id, series_id, ds, y, pos AS point_pos,
       CASE WHEN n <= 14 THEN 'insufficient_data' WHEN pos > n - 14 THEN 'test'
            ELSE 'train' END AS raw_split,
       CASE WHEN n <= 42 THEN 'insufficient_data' WHEN pos <= 28 THEN 'warm_up'
            WHEN pos > n - 14 THEN 'test' ELSE 'train' END AS feature_split
FROM $points
