-- One chart row per entry of each usable response.
SELECT response_id, list_pos::INT AS list_pos, market_id, chart_date,
       coalesce(item ->> 'movieNm', '') AS movie_nm,
       coalesce(item ->> 'openDt', '') AS open_dt,
       coalesce(item ->> 'audiCnt', '') AS audi_cnt,
       coalesce(item ->> 'audiAcc', '') AS audi_acc,
       coalesce(item ->> 'scrnCnt', '') AS scrn_cnt,
       coalesce(item ->> 'showCnt', '') AS show_cnt,
       coalesce(item ->> 'rank', '') AS chart_rank,
       coalesce(item ->> 'rankInten', '') AS rank_inten,
       coalesce(item ->> 'movieCd', '') AS movie_cd
FROM (
    SELECT response_id, market_id, chart_date, unnest(items) AS item, generate_subscripts(items, 1) AS list_pos
    FROM {{judged_responses}}
    WHERE outcome = 'ok'
)
