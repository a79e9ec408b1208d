WITH points AS $points,
input AS (
    SELECT series_id, pos, ds, y FROM points
    UNION ALL
    SELECT series_id, pos + 1, ds + INTERVAL 24 HOUR, NULL FROM points WHERE pos = n
)
SELECT * EXCLUDE (pos, y) FROM $features_of_input WHERE y IS NULL
