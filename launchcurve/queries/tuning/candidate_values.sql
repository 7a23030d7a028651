-- The distinct second-stage values of each search and parameter.
WITH chosen AS (
    FROM {{parameter_values}} SEMI JOIN (FROM {{ranked_trials}} WHERE stage = 1 AND place <= 3) USING (trial_id)
), pool AS (
    SELECT *, row_number() OVER (PARTITION BY param_name ORDER BY pool_pos) AS step FROM search_space
), rates AS (
    SELECT search_id, param_name, unnest([param_value / 2, param_value, param_value * 2]) AS rate
    FROM chosen
    WHERE param_name = 'learning_rate'
)
SELECT search_id, param_name, rate AS param_value FROM rates WHERE rate BETWEEN 9e-5 AND 11e-3
UNION
SELECT search_id, chosen.param_name, near.param_value
FROM chosen
JOIN pool AS own USING (param_name, param_value)
JOIN pool AS near ON own.param_name = near.param_name AND abs(own.step - near.step) <= 1
WHERE chosen.param_name <> 'learning_rate'
