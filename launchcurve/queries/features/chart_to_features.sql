-- The feature table of the chart's own first weeks.
WITH first_weeks AS {{first_week_table}}
SELECT * FROM {{feature_table}}
