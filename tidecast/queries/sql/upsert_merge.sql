SELECT series_id, ds, coalesce(i.y, s.y) AS y,
       CASE WHEN s.y IS NULL THEN 'inserted' WHEN i.y IS NULL THEN 'untouched'
            WHEN s.y = i.y THEN 'unchanged' ELSE 'updated' END AS change_kind
FROM $stored_points AS s FULL JOIN $ingest_table_source AS i USING (series_id, ds)
