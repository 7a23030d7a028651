-- Maximal runs of missing dates, and the films that opened during one or in the six days before.
WITH numbered AS (
    SELECT *, due_date - (row_number() OVER (PARTITION BY market_id ORDER BY due_date))::INT AS island
    FROM {{due_dates}}
    WHERE NOT is_stored
), gaps AS (
    SELECT market_id, min(due_date) AS gap_start, max(due_date) AS gap_end, count(*)::INT AS gap_days
    FROM numbered
    GROUP BY market_id, island
)
SELECT gaps.market_id, gap_start, gap_end, gap_days, count(DISTINCT movie_cd) AS films_cut
FROM gaps
LEFT JOIN {{chart_clean}} AS clean ON gaps.market_id = clean.market_id AND open_dt BETWEEN gap_start - 6 AND gap_end
GROUP BY ALL
