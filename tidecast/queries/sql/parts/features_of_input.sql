-- The features of a relation `input` that has series_id, pos, ds and y.
SELECT *,
       isodow(ds) - 1 AS day_of_week, day(ds) AS day_of_month, month(ds) AS month,
       (isodow(ds) > 5)::INT AS is_weekend,
       lag(y, 1) OVER w AS lag_1, lag(y, 2) OVER w AS lag_2, lag(y, 3) OVER w AS lag_3,
       lag(y, 7) OVER w AS lag_7, lag(y, 14) OVER w AS lag_14, lag(y, 28) OVER w AS lag_28,
       avg(y) OVER w7 AS roll_mean_7, stddev_samp(y) OVER w7 AS roll_std_7,
       avg(y) OVER w14 AS roll_mean_14, stddev_samp(y) OVER w14 AS roll_std_14
FROM input
WINDOW w AS (PARTITION BY series_id ORDER BY pos),
       w7 AS (PARTITION BY series_id ORDER BY pos ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
       w14 AS (PARTITION BY series_id ORDER BY pos ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
QUALIFY pos > 28
