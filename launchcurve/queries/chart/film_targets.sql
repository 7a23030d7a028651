-- Each film's highest running total and the span of its run.
SELECT movie_cd,
       trunc(max(audi_acc))::BIGINT AS target_audience,
       min(chart_date) AS first_date,
       max(chart_date) AS last_date,
       count(DISTINCT chart_date) AS chart_days,
       bool_or(on_latest_list) AS still_charting
FROM (SELECT *, chart_date = max(chart_date) OVER (PARTITION BY market_id) AS on_latest_list FROM {{chart_clean}})
GROUP BY movie_cd
