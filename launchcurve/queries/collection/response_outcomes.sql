-- Why each response does or does not give chart rows.
SELECT response_id, market_id, chart_date, outcome, entries,
       outcome = 'ok'
           AND row_number() OVER (PARTITION BY market_id, chart_date, outcome ORDER BY response_id) = 1 AS is_first
FROM {{judged_responses}}
