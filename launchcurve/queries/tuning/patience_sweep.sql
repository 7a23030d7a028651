-- Epochs saved and loss given up under each patience.
SELECT patience,
       count(trial_id) AS trials,
       count(*) FILTER (stopped_early) AS stopped,
       coalesce(sum(epochs_saved), 0)::BIGINT AS epochs_saved,
       count(*) FILTER (best_val_loss > lowest_loss) AS missed_best,
       avg(best_val_loss - lowest_loss) AS mean_regret
FROM unnest([2, 5, 10, 20]) AS settings(patience) LEFT JOIN {{stopping_points}} USING (patience)
GROUP BY patience
