-- Every usable model's forecast and band for every archived film.
WITH featured AS {{feature_table}}, asked AS (
    SELECT movie_cd AS id, features, week1_total, target_audience,
           unnest((SELECT list(model_id) FROM {{usable_models}})) AS model_id
    FROM {{feature_vectors}}
)
SELECT id AS movie_cd, model_id, target_audience, pred_log, forecast, lower_bound, upper_bound
FROM asked JOIN {{network_forecasts}} USING (id, model_id)
