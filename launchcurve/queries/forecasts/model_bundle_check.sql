-- Each model's stored tensors against those that its metadata calls for.
WITH configs AS (
    SELECT model_id, best_hyperparameters.num_layers AS depth, best_hyperparameters.hidden_units AS units,
           len(feature_mean) = 16 AND len([x FOR x IN feature_mean IF isfinite(x)]) = 16
               AND len(feature_std) = 16 AND len([x FOR x IN feature_std IF isfinite(x) AND x > 0]) = 16
               AND isfinite(test_performance.mape) AND depth > 0 AND units > 0 AS sound
    FROM model_configs
), layers AS (
    SELECT *, unnest(range(1, depth + 2)) AS layer FROM configs
), expected AS (
    SELECT model_id, layer, IF(layer > depth, 1, units) AS outputs, IF(layer = 1, 16, units) AS inputs,
           unnest(['weight', 'bias', 'bn_weight', 'bn_bias', 'bn_mean', 'bn_var'][1:IF(layer > depth, 2, 6)]) AS tensor
    FROM layers
), compared AS (
    SELECT model_id,
           bool_and(coalesce(
               outputs IS NOT NULL
                   AND shape = IF(tensor = 'weight', [outputs, inputs], [outputs])
                   AND len(vals) = list_product(shape)
                   AND len([x FOR x IN vals IF isfinite(x)]) = len(vals),
               false)) AS matching,
           count(vals) AS tensors,
           coalesce(sum(len(vals)), 0)::BIGINT AS stored_values
    FROM expected FULL JOIN model_weights USING (model_id, layer, tensor)
    GROUP BY model_id
)
SELECT model_id,
       CASE WHEN configs.model_id IS NULL THEN 'no_config'
            WHEN coalesce(tensors, 0) = 0 THEN 'no_weights'
            WHEN sound AND matching THEN 'ok'
            ELSE 'mismatch'
       END AS status,
       coalesce(tensors, 0) AS tensors,
       coalesce(stored_values, 0) AS stored_values
FROM configs FULL JOIN compared USING (model_id)
