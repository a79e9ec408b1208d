WITH highest AS (SELECT series_id, max(version) AS highest FROM model_bundles GROUP BY 1),
numbered AS (
    SELECT training_id, series_id, champion,
           CASE WHEN champion <> 'seasonal' THEN coalesce(highest, 0) + row_number() OVER (
               PARTITION BY series_id, champion = 'seasonal' ORDER BY trained_at, training_id)
           END AS version
    FROM $pick_champion
    JOIN training_runs USING (training_id, series_id)
    LEFT JOIN highest USING (series_id)
    WHERE champion IS NOT NULL
)
SELECT *, coalesce(version::VARCHAR, 'seasonal-bundle-only') AS model_version,
       coalesce(version = max(version) OVER (PARTITION BY series_id), false) AS has_alias
FROM numbered
