WITH marked AS (SELECT series_id, if(isfinite(y), ds, NULL) AS ds FROM series_points)
SELECT series_id, count(*) AS n_rows, count(ds) AS n_points,
       count(ds) - count(DISTINCT ds) AS n_repeats, min(ds) AS first_ds, max(ds) AS last_ds,
       coalesce(max(ds)::DATE - min(ds)::DATE + 1 - count(DISTINCT ds::DATE), 0) AS missing_days,
       greatest(count(ds) - 28, 0) AS n_feature_rows,
       count(ds) >= 43 AS can_train, count(ds) >= 180 AS can_check_drift
FROM marked
GROUP BY series_id
