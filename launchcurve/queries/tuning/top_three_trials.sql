-- The three best random-stage trials of each search.
SELECT search_id, place, trial, learning_rate, num_layers, hidden_units, dropout_rate, batch_size,
       val_mae, val_mape, val_r2, time_seconds
FROM {{ranked_trials}}
WHERE stage = 1 AND place <= 3
