-- The first row of each film and day, with its number of copies.
WITH filled AS (
    SELECT movie_cd, day_offset, line_no, chart_date, coalesce(trunc(COLUMNS('_(cnt|rank|inten)$')), 0)::BIGINT
    FROM {{chart_clean}}
)
SELECT *,
       count(*) OVER film_day AS copies,
       count(DISTINCT [audi_cnt, scrn_cnt, show_cnt, chart_rank, rank_inten]) OVER film_day > 1 AS conflicting
FROM filled
WINDOW film_day AS (PARTITION BY movie_cd, day_offset)
QUALIFY line_no = min(line_no) OVER film_day
