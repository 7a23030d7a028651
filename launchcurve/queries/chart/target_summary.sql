-- The targets of the first-week table, overall and per opening year.
SELECT coalesce(open_year::VARCHAR, 'all') AS period,
       count(*) AS films,
       min(target_audience) AS min_target,
       max(target_audience) AS max_target,
       avg(target_audience) AS mean_target,
       median(target_audience::DOUBLE) AS median_target
FROM {{first_week_table}}
GROUP BY ROLLUP (open_year)
HAVING count(*) > 0
