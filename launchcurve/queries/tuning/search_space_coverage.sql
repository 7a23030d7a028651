-- How often and how well each combination of the pools has been tried.
WITH choices AS (SELECT 0 AS search_id, param_name, param_value, pool_pos AS sort_key FROM search_space)
SELECT grid.trial AS combo_no, learning_rate, num_layers, hidden_units, dropout_rate, batch_size,
       count(trial_id) AS trials,
       count(*) FILTER (isfinite(val_mae)) AS scored,
       avg(val_mae) FILTER (isfinite(val_mae)) AS mean_mae,
       min(val_mae) FILTER (isfinite(val_mae)) AS best_mae
FROM {{numbered_grid}} AS grid
LEFT JOIN trial_log USING (learning_rate, num_layers, hidden_units, dropout_rate, batch_size)
GROUP BY ALL
