-- Stored rows that have a time and a finite value, numbered within their series.
SELECT *,
       row_number() OVER (PARTITION BY series_id ORDER BY ds, row_id) AS pos,
       count(*) OVER (PARTITION BY series_id) AS n
FROM series_points
WHERE ds IS NOT NULL AND isfinite(y)
