-- Where each trial stops under patience 10.
SELECT trial_id, stop_epoch, stopped_early, best_epoch, best_val_loss, epochs_saved
FROM {{stopping_points}}
WHERE patience = 10
