-- Where each trial stops under patience 2, 5, 10 and 20.
WITH logged AS (
    SELECT DISTINCT trial_id, epoch, IF(isfinite(val_loss), val_loss, NULL) AS loss FROM epoch_losses WHERE epoch <= 100
), running AS (
    SELECT *, min(loss) OVER (PARTITION BY trial_id ORDER BY epoch) AS best_val_loss,
           min(loss) OVER (PARTITION BY trial_id) AS lowest_loss,
           (row_number() OVER (PARTITION BY trial_id ORDER BY epoch DESC) - 1)::INT AS epochs_saved
    FROM logged
), plateaus AS (
    SELECT *, IF(best_val_loss IS NULL, NULL, min(epoch) OVER plateau) AS best_epoch,
           (row_number() OVER plateau - IF(best_val_loss IS NULL, 0, 1))::INT AS stale_epochs
    FROM running
    WINDOW plateau AS (PARTITION BY trial_id, best_val_loss ORDER BY epoch)
)
SELECT * EXCLUDE (epoch, loss), epoch AS stop_epoch, stale_epochs = patience AS stopped_early
FROM (SELECT *, unnest([2, 5, 10, 20]) AS patience FROM plateaus)
WHERE stale_epochs = patience OR epochs_saved = 0
QUALIFY epoch = min(epoch) OVER (PARTITION BY trial_id, patience)
