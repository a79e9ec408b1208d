SELECT series_id, ds, y,
       lag(y, 1) OVER w AS lag_1, lag(y, 2) OVER w AS lag_2, lag(y, 3) OVER w AS lag_3,
       lag(y, 7) OVER w AS lag_7, lag(y, 14) OVER w AS lag_14, lag(y, 28) OVER w AS lag_28,
       if(count(y) OVER w7 = 7, avg(y) OVER w7, NULL) AS roll_mean_7,
       if(count(y) OVER w7 = 7, stddev_samp(y) OVER w7, NULL) AS roll_std_7,
       if(count(y) OVER w14 = 14, avg(y) OVER w14, NULL) AS roll_mean_14,
       if(count(y) OVER w14 = 14, stddev_samp(y) OVER w14, NULL) AS roll_std_14
FROM $regularize_daily
WINDOW w AS (PARTITION BY series_id ORDER BY ds),
       w7 AS (PARTITION BY series_id ORDER BY ds ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
       w14 AS (PARTITION BY series_id ORDER BY ds ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
QUALIFY y IS NOT NULL
