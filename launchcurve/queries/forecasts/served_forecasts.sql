-- The newest usable model's forecast and band for every archived film.
SELECT model_id, movie_cd, pred_log, forecast, lower_bound, upper_bound
FROM {{archive_forecasts}}
WHERE model_id = (SELECT model_id FROM {{usable_models}} WHERE is_newest)
