-- The prediction per key of a relation `asked` (key, bundle_id, inputs as a map from name to value).
WITH RECURSIVE nodes AS (
    SELECT bundle_id, unnest(nodes, recursive := true) FROM model_bundles
), single_nodes AS (
    SELECT * FROM nodes QUALIFY count(*) OVER (PARTITION BY bundle_id, tree, node) = 1
), walk AS (
    SELECT key, bundle_id, inputs, tree, 1::BIGINT AS node
    FROM asked JOIN (SELECT DISTINCT bundle_id, tree FROM nodes) USING (bundle_id)
    UNION ALL
    SELECT key, bundle_id, inputs, tree, 2 * node + (inputs[feature] >= threshold)::INT
    FROM walk JOIN single_nodes USING (bundle_id, tree, node)
    WHERE feature IS NOT NULL
)
SELECT key, CASE WHEN count(leaf) = count(*) THEN any_value(base_score) + sum(leaf) END AS prediction
FROM walk
LEFT JOIN single_nodes USING (bundle_id, tree, node)
JOIN model_bundles USING (bundle_id)
WHERE feature IS NULL
GROUP BY key
