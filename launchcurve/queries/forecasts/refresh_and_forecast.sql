-- The newest model's forecast for every film of the chart after a collection run.
WITH featured AS {{feature_upsert}}, asked AS (
    SELECT *, movie_cd AS id, (SELECT model_id FROM {{usable_models}} WHERE is_newest) AS model_id
    FROM {{feature_vectors}}
)
SELECT movie_cd, model_id, week1_total, target_audience AS audience_so_far, forecast, lower_bound, upper_bound,
       merge_action = 'inserted' AS is_new
FROM asked JOIN {{network_forecasts}} USING (id, model_id)
