-- Each usable model's errors with every feature in turn held at its mean; position 0 holds none.
WITH featured AS {{feature_table}}, asked AS (
    SELECT struct_pack(movie_cd, held) AS id, model_id, week1_total, target_audience, held,
           [IF(i = held, feature_mean[i], features[i]) FOR i IN range(1, 17)] AS features
    FROM (SELECT *, unnest(range(17)) AS held
          FROM (SELECT *, unnest((SELECT list(model_id) FROM {{usable_models}})) AS model_id FROM {{feature_vectors}}))
    JOIN model_configs USING (model_id)
    WHERE target_audience >= 0
), errors AS (
    SELECT model_id, held, count(*) AS films, avg(abs(target_audience - forecast)) AS mae,
           avg((pred_log - ln(1 + target_audience)) ** 2) AS log_mse
    FROM asked JOIN {{network_forecasts}} USING (id, model_id)
    GROUP BY ALL
)
SELECT model_id,
       ['day1_audience', 'day2_audience', 'day3_audience', 'day4_audience', 'day5_audience', 'day6_audience',
        'day7_audience', 'open_year', 'open_month', 'week1_total', 'avg_screen_count', 'avg_show_count', 'avg_rank',
        'rank_trend', 'day_over_day_ratio', 'weekend_ratio'][one.held] AS feature,
       one.films, base.mae AS base_mae, base.log_mse AS base_log_mse, one.mae AS held_mae, one.log_mse AS held_log_mse
FROM errors AS one JOIN errors AS base USING (model_id)
WHERE one.held > 0 AND base.held = 0
