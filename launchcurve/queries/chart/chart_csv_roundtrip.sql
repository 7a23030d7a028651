-- The chart as CSV gives it back: unchanged, but with null for empty text.
SELECT line_no, market_id, nullif(COLUMNS(* EXCLUDE (line_no, market_id)), '') AS '\0' FROM daily_chart
