-- The ten best trials of each search and stage, with the number of scored trials.
SELECT search_id, stage, place, trial, learning_rate, num_layers, hidden_units, dropout_rate, batch_size,
       val_mae, scored_trials
FROM {{ranked_trials}}
WHERE place <= 10
