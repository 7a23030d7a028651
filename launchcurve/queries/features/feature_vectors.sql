-- The rows of an enclosing query's "featured" that have all sixteen features, with these as a list.
SELECT *,
       [day1_audience, day2_audience, day3_audience, day4_audience, day5_audience, day6_audience, day7_audience,
        open_year, open_month, week1_total, avg_screen_count, avg_show_count, avg_rank, rank_trend,
        day_over_day_ratio, weekend_ratio]::DOUBLE[] AS features
FROM featured
WHERE list_count(features) = 16
