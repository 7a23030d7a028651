-- Every tensor of the usable models, with its name in an exported folder and its model's metadata.
SELECT model_id, layer, tensor,
       concat('network.', (layer - 1) * IF(dropout_rate > 0 AND NOT isnan(dropout_rate), 4, 3) + (tensor ^@ 'bn_')::INT,
              '.', CASE tensor WHEN 'bn_mean' THEN 'running_mean'
                               WHEN 'bn_var' THEN 'running_var'
                               ELSE replace(tensor, 'bn_', '')
                   END) AS tensor_name,
       shape, vals, feature_mean, feature_std, learning_rate, num_layers, hidden_units, dropout_rate, batch_size,
       mae AS test_mae, mape AS test_mape, r2 AS test_r2
FROM (SELECT *, unnest(best_hyperparameters), unnest(test_performance) FROM {{usable_models}})
JOIN model_weights USING (model_id)
