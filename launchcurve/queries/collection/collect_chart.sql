-- The rows of the earliest usable response for each planned date.
SELECT entry.market_id, chart_date, list_pos,
       movie_nm, open_dt, audi_cnt, audi_acc, scrn_cnt, show_cnt, chart_rank, rank_inten, movie_cd
FROM {{response_flatten}} AS entry
JOIN {{backfill_plan}} AS planned
  ON entry.market_id = planned.market_id AND chart_date = strftime(fetch_date, '%Y%m%d')
QUALIFY response_id = min(response_id) OVER (PARTITION BY entry.market_id, chart_date)
