-- The grid trials that no second-stage trial has settled.
SELECT search_id, grid.trial, learning_rate, num_layers, hidden_units, dropout_rate, batch_size,
       IF(count(trial_id) > 0, 'failed', 'not_run') AS reason
FROM {{refined_grid}} AS grid
LEFT JOIN (FROM trial_log WHERE stage = 2)
    USING (search_id, learning_rate, num_layers, hidden_units, dropout_rate, batch_size)
GROUP BY ALL
HAVING count(*) FILTER (isfinite(val_mae)) = 0
