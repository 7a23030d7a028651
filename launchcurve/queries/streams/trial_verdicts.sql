-- Whether each trial should stop, has finished or is still running.
SELECT trial_id,
       CASE WHEN stopped_early THEN 'stop' WHEN stop_epoch = 100 THEN 'finished' ELSE 'running' END AS verdict,
       stop_epoch AS last_epoch, best_epoch, best_val_loss, stale_epochs
FROM {{stopping_points}}
WHERE patience = 10
