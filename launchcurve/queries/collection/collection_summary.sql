-- What one collection run does for each market.
WITH before AS (
    SELECT market_id, count(due_date) AS due_dates, count(*) FILTER (is_stored) AS stored_dates
    FROM markets LEFT JOIN {{due_dates}} USING (market_id)
    GROUP BY market_id
), gained AS (
    SELECT market_id, count(DISTINCT chart_date) AS dates_ok, count(list_pos) AS rows_added
    FROM markets LEFT JOIN {{collect_chart}} USING (market_id)
    GROUP BY market_id
)
SELECT market_id, due_dates, stored_dates,
       least(due_dates - stored_dates, 3000) AS dates_tried,
       dates_ok,
       dates_tried - dates_ok AS dates_failed,
       rows_added,
       due_dates - stored_dates - dates_tried AS dates_left,
       dates_tried = 3000 AS quota_reached
FROM before JOIN gained USING (market_id)
