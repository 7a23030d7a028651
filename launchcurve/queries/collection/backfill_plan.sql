-- Each market's earliest 3,000 missing dates.
SELECT market_id, due_date AS fetch_date,
       (row_number() OVER (PARTITION BY market_id ORDER BY due_date))::INT AS fetch_order,
       greatest(count(*) OVER (PARTITION BY market_id) - 3000, 0) AS remaining
FROM {{due_dates}}
WHERE NOT is_stored
QUALIFY fetch_order <= 3000
