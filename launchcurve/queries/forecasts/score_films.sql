-- Every usable model's output for every archived film.
SELECT model_id, movie_cd, pred_log, forecast FROM {{archive_forecasts}}
