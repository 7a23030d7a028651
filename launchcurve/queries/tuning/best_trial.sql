-- Each search's best second-stage trial.
WITH searches AS (
    SELECT search_id,
           min(val_mae) FILTER (stage = 1 AND isfinite(val_mae)) AS stage1_mae,
           sum(IF(isfinite(time_seconds), time_seconds, 0)) AS total_seconds
    FROM trial_log
    GROUP BY search_id
)
SELECT search_id, trial, learning_rate, num_layers, hidden_units, dropout_rate, batch_size, val_mae,
       stage1_mae, stage1_mae - val_mae AS gain, total_seconds
FROM {{ranked_trials}} JOIN searches USING (search_id)
WHERE stage = 2 AND place = 1
