-- Accuracy per trial and set.
SELECT trial_id, split_name,
       count(*) AS films,
       avg(abs(miss)) AS mae,
       coalesce(100 * avg(abs(miss) / actual) FILTER (actual <> 0), 0) AS mape,
       IF(count(DISTINCT actual) = 1, 0, 1 - avg(miss * miss) / var_pop(actual)) AS r2,
       avg((pred_log - ln(1 + actual)) ** 2) AS log_mse
FROM {{counted_scores}}
GROUP BY ALL
