-- Features of the first 3, 7 and 14 days.
WITH windowed AS (
    SELECT days.*, open_dt, unnest([n FOR n IN [3, 7, 14] IF days.day_offset <= n]) AS n_days
    FROM {{film_days_dedup}} AS days JOIN {{chart_clean}} USING (line_no)
), dated AS (
    SELECT *, arg_min(open_dt, line_no) OVER (PARTITION BY n_days, movie_cd) AS opened FROM windowed
)
SELECT n_days, movie_cd, strftime(opened, '%Y%m%d') AS open_dt,
       sum(audi_cnt)::BIGINT AS window_total,
       round_even(sum(scrn_cnt) / n_days * 100, 0) / 100 AS avg_screen_count,
       round_even(sum(show_cnt) / n_days * 100, 0) / 100 AS avg_show_count,
       round_even(sum(chart_rank) / n_days * 100, 0) / 100 AS avg_rank,
       round_even(sum(rank_inten) / n_days * 100, 0) / 100 AS rank_trend,
       CASE WHEN arg_min(audi_cnt, day_offset) > 0
            THEN round_even(arg_max(audi_cnt, day_offset) / arg_min(audi_cnt, day_offset) * 10000, 0) / 10000
            ELSE 0
       END AS last_to_first_ratio,
       CASE WHEN window_total > 0
            THEN round_even(sum(IF(isodow(opened + day_offset - 1) >= 6, audi_cnt, 0))
                            / window_total * 10000, 0) / 10000
            ELSE 0
       END AS weekend_ratio,
       target_audience
FROM dated JOIN {{film_targets}} USING (movie_cd)
WHERE target_audience IS NOT NULL
GROUP BY n_days, movie_cd, opened, target_audience
HAVING count(*) = n_days
