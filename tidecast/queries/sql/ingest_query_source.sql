SELECT series_id, ds::DATE::TIMESTAMP AS ds, sum(y) AS y FROM $points GROUP BY 1, 2
