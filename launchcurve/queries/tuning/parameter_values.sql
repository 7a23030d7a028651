-- Five rows per scored trial, one for each parameter.
SELECT trial_id, search_id, stage, val_mae,
       unnest([1, 2, 3, 4, 5]) AS param_no,
       unnest(['learning_rate', 'num_layers', 'hidden_units', 'dropout_rate', 'batch_size']) AS param_name,
       unnest([learning_rate, num_layers, hidden_units, dropout_rate, batch_size]::DOUBLE[]) AS param_value
FROM trial_log
WHERE isfinite(val_mae)
