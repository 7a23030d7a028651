-- The usable rows from opening day on.
SELECT line_no, market_id, movie_cd, movie_nm, chart_date, open_dt, day_offset,
       audi_cnt, audi_acc, scrn_cnt, show_cnt, chart_rank, rank_inten
FROM {{typed_chart}}
WHERE has_required AND day_offset >= 1
