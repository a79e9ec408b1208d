-- The points that are later than every point of their series that arrived before them.
SELECT row_id, series_id, ds, y, row_number() OVER (PARTITION BY series_id ORDER BY ds) AS pos
FROM (
    SELECT * FROM $points
    QUALIFY coalesce(ds > max(ds) OVER (PARTITION BY series_id ORDER BY row_id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
)
