WITH merged AS $upsert_merge,
cuts AS (
    SELECT series_id, min(ds) AS cut FROM merged WHERE change_kind IN ('inserted', 'updated') GROUP BY 1
), input AS (
    SELECT series_id, row_number() OVER (PARTITION BY series_id ORDER BY ds) AS pos, ds, y
    FROM merged
    WHERE isfinite(y)
)
SELECT * EXCLUDE (pos, cut) FROM $features_of_input JOIN cuts USING (series_id) WHERE ds >= cut
