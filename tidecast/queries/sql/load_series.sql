SELECT * REPLACE (if(isnan(price), NULL, price) AS price) FROM series_points WHERE NOT isnan(y)
