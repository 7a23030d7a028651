-- The hold-out scores that count, with their forecasts and errors.
SELECT DISTINCT *, greatest(exp(pred_log) - 1, 0) AS forecast, actual - forecast AS miss
FROM holdout_scores
WHERE isfinite(pred_log) AND actual >= 0
