SELECT series_id, bundle_id, version
FROM model_bundles
WHERE version IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY version DESC, bundle_id DESC) = 1
