-- The chart after one collection run.
SELECT * FROM daily_chart
UNION ALL BY NAME
SELECT * EXCLUDE (list_pos),
       (SELECT coalesce(max(line_no), 0) FROM daily_chart)
           + row_number() OVER (ORDER BY market_id, chart_date, list_pos) AS line_no
FROM {{collect_chart}}
