-- The earliest usable list of every date that the chart lacks.
SELECT market_id, chart_date, list_pos, * EXCLUDE (market_id, chart_date, list_pos)
FROM {{response_flatten}} AS entry
WHERE NOT EXISTS (
    FROM daily_chart AS kept
    WHERE kept.market_id = entry.market_id
      AND regexp_replace(kept.chart_date, '^[[:space:]]+|[[:space:]]+$', '', 'g')
          = regexp_replace(entry.chart_date, '^[[:space:]]+|[[:space:]]+$', '', 'g')
)
QUALIFY response_id = min(response_id) OVER (PARTITION BY market_id, chart_date)
