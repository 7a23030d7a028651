-- The mean learning curve of each learning rate.
WITH running AS (
    SELECT *, min(val_loss) OVER (PARTITION BY trial_id ORDER BY epoch) AS best_so_far
    FROM (SELECT DISTINCT * FROM epoch_losses WHERE isfinite(train_loss) AND isfinite(val_loss))
)
SELECT learning_rate, epoch, count(*) AS trials, avg(train_loss) AS mean_train_loss,
       avg(val_loss) AS mean_val_loss, avg(best_so_far) AS mean_best_so_far
FROM running JOIN trial_log USING (trial_id)
GROUP BY ALL
