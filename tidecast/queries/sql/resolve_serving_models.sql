WITH latest AS (
    SELECT series_id, first(bundle_id ORDER BY saved_at DESC, bundle_id DESC) AS latest_bundle_id
    FROM model_bundles
    GROUP BY 1
), production AS (
    SELECT * FROM model_bundles
    WHERE version IS NOT NULL AND lower(stage) = 'production'
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY version DESC, bundle_id DESC) = 1
)
SELECT series_id, latest_bundle_id, c.bundle_id AS champion_bundle_id, c.version AS champion_version,
       p.bundle_id AS production_bundle_id, p.version AS production_version
FROM latest LEFT JOIN $champion_bundles AS c USING (series_id) LEFT JOIN production AS p USING (series_id)
