-- The derived features and the target, described one by one.
WITH observed AS (
    FROM (SELECT COLUMNS(* EXCLUDE (movie_cd, movie_nm, open_dt))::DOUBLE FROM {{feature_table}})
    UNPIVOT (number FOR feature IN (COLUMNS(*)))
)
SELECT feature, count(number) AS films, avg(number) AS mean_value, median(number) AS median_value,
       min(number) AS min_value, max(number) AS max_value
FROM unnest(['week1_total', 'avg_screen_count', 'avg_show_count', 'avg_rank', 'rank_trend',
             'day_over_day_ratio', 'weekend_ratio', 'target_audience']) AS described(feature)
LEFT JOIN observed USING (feature)
GROUP BY feature
