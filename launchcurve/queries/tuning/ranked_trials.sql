-- The scored trials with their place in their search and stage.
SELECT *,
       (row_number() OVER (PARTITION BY search_id, stage ORDER BY val_mae, trial, trial_id))::INT AS place,
       count(*) OVER (PARTITION BY search_id, stage) AS scored_trials
FROM trial_log
WHERE isfinite(val_mae)
