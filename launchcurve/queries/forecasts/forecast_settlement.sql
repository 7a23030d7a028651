-- Whether, and when, each charted film's run broke or held the newest model's band.
WITH featured AS {{chart_to_features}}, asked AS (
    SELECT *, movie_cd AS id, (SELECT model_id FROM {{usable_models}} WHERE is_newest) AS model_id
    FROM {{feature_vectors}}
), clean AS {{chart_clean}}
SELECT movie_cd, model_id, forecast, lower_bound, upper_bound, target_audience AS audience_so_far,
       CASE WHEN target_audience > upper_bound THEN 'above'
            WHEN still_charting THEN 'open'
            WHEN target_audience < lower_bound THEN 'below'
            ELSE 'within'
       END AS outcome,
       CASE WHEN target_audience > upper_bound
            THEN (SELECT min(chart_date) FROM clean WHERE clean.movie_cd = id AND trunc(audi_acc) > upper_bound)
            WHEN NOT still_charting THEN last_date
       END AS settled_on
FROM {{network_forecasts}} JOIN {{film_targets}} ON movie_cd = id
