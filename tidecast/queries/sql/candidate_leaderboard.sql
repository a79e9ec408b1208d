SELECT metric_name, model_name, count(*) AS n_entries,
       count(*) FILTER (place = 1) AS n_champion, count(*) FILTER (place = 2) AS n_challenger,
       n_champion / n_entries AS win_rate, median(mape) FILTER (isfinite(mape)) AS median_mape
FROM $ranked_candidates
GROUP BY 1, 2
