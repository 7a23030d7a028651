-- Every search's second-stage trials.
WITH choices AS (SELECT *, param_value AS sort_key FROM {{candidate_values}})
SELECT * FROM {{numbered_grid}}
