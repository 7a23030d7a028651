-- The sixteen features in model order.
SELECT feature, feature_pos::INT AS feature_pos
FROM unnest(['day1_audience', 'day2_audience', 'day3_audience', 'day4_audience', 'day5_audience', 'day6_audience',
             'day7_audience', 'open_year', 'open_month', 'week1_total', 'avg_screen_count', 'avg_show_count',
             'avg_rank', 'rank_trend', 'day_over_day_ratio', 'weekend_ratio'])
     WITH ORDINALITY AS positions(feature, feature_pos)
