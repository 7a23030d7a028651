-- The forward pass and the band for an enclosing query's "asked": id, model_id, features and week1_total.
WITH RECURSIVE models AS {{usable_models}}, layers AS (
    FROM (SELECT model_id, layer, tensor, vals::DOUBLE[] AS vals FROM model_weights SEMI JOIN models USING (model_id))
    PIVOT (first(vals) FOR tensor IN ('weight', 'bias', 'bn_weight', 'bn_bias', 'bn_mean', 'bn_var'))
), units AS (
    SELECT model_id, layer, unnest([
        struct_pack(
            unit := u,
            weights := weight[(u - 1) * len(weight) // len(bias) + 1 : u * len(weight) // len(bias)],
            bias := bias[u], gain := bn_weight[u], shift := bn_bias[u], centre := bn_mean[u], spread := bn_var[u]
        ) FOR u IN range(1, len(bias) + 1)
    ], max_depth := 2)
    FROM layers
), signals (id, model_id, layer, signal) AS (
    SELECT id, model_id, 0, [(features[i] - feature_mean[i]) / feature_std[i] FOR i IN range(1, 17)]
    FROM asked JOIN models USING (model_id)
    UNION ALL
    SELECT id, model_id, layer,
           list(IF(gain IS NULL, z, greatest((z - centre) / sqrt(spread + 0.00001) * gain + shift, 0)) ORDER BY unit)
    FROM (
        SELECT id, units.* EXCLUDE (weights), list_dot_product(signal, weights) + bias AS z
        FROM signals JOIN units ON signals.model_id = units.model_id AND signals.layer + 1 = units.layer
    )
    GROUP BY id, model_id, layer
)
SELECT id, model_id,
       signal[1] AS pred_log,
       greatest(exp(pred_log) - 1, 0) AS forecast,
       IF(isinf(forecast), week1_total, greatest(week1_total, forecast - forecast * test_performance.mape / 100))
           AS lower_bound,
       forecast + forecast * test_performance.mape / 100 AS upper_bound
FROM signals JOIN models USING (model_id) JOIN asked USING (id, model_id)
WHERE layer = best_hyperparameters.num_layers + 1
