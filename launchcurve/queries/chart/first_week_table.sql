-- One wide row per film with seven complete days and a target.
WITH listings AS (
    SELECT movie_cd, movie_nm, open_dt AS opened
    FROM {{chart_clean}}
    WHERE day_offset <= 7
    QUALIFY row_number() OVER (PARTITION BY movie_cd ORDER BY line_no) = 1
), wide AS (
    FROM {{film_days_dedup}} PIVOT (
        min(audi_cnt) AS audience, min(scrn_cnt) AS scrn_cnt, min(show_cnt) AS show_cnt,
        min(chart_rank) AS rank, min(rank_inten) AS rank_inten
        FOR day_offset IN (1 AS day1, 2 AS day2, 3 AS day3, 4 AS day4, 5 AS day5, 6 AS day6, 7 AS day7)
        GROUP BY movie_cd
    )
)
SELECT movie_cd, movie_nm, strftime(opened, '%Y%m%d') AS open_dt, COLUMNS('^day\d_'),
       year(opened)::INT AS open_year, month(opened)::INT AS open_month, target_audience
FROM listings JOIN wide USING (movie_cd) JOIN {{film_targets}} USING (movie_cd)
WHERE COLUMNS('_audience$') IS NOT NULL
