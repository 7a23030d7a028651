-- Each market's calls, cut into runs wherever they pause for more than 30 minutes.
WITH paused AS (
    SELECT *,
           fetched_at > lag(fetched_at) OVER (PARTITION BY market_id ORDER BY fetched_at) + INTERVAL 30 MINUTE AS pause
    FROM {{judged_responses}}
), numbered AS (
    SELECT *, count(*) FILTER (pause) OVER (PARTITION BY market_id ORDER BY fetched_at) AS run FROM paused
)
SELECT market_id,
       min(response_id) AS first_response_id,
       min(fetched_at)::DATE AS run_day,
       (epoch_us(max(fetched_at)) - epoch_us(min(fetched_at))) / 1e6 AS run_seconds,
       count(*) AS calls,
       count(DISTINCT chart_date) AS dates_tried,
       count(DISTINCT chart_date) FILTER (outcome = 'ok') AS dates_ok,
       dates_tried - dates_ok AS dates_failed
FROM numbered
GROUP BY market_id, run
