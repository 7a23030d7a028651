-- The newest model's forecast for every film with seven complete days, whether or not it has a target.
WITH all_labelled AS (SELECT * REPLACE ('0' AS audi_acc) FROM daily_chart),
featured AS (WITH daily_chart AS (FROM all_labelled) SELECT * FROM {{chart_to_features}}),
completed AS (
    SELECT movie_cd, max(line_no) AS completed_line FROM {{film_days_dedup}} WHERE day_offset <= 7 GROUP BY movie_cd
), asked AS (
    SELECT *, movie_cd AS id, (SELECT model_id FROM {{usable_models}} WHERE is_newest) AS model_id
    FROM {{feature_vectors}} JOIN completed USING (movie_cd)
)
SELECT movie_cd, completed_line, model_id, week1_total, forecast, lower_bound, upper_bound
FROM asked JOIN {{network_forecasts}} USING (id, model_id)
