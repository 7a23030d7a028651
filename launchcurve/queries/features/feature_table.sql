-- The sixteen features and the target of each first-week row.
WITH packed AS (
    SELECT *,
           [*COLUMNS('^day\d_audience$')] AS audiences,
           [*COLUMNS('^day\d_scrn_cnt$')] AS screens,
           [*COLUMNS('^day\d_show_cnt$')] AS shows,
           [*COLUMNS('^day\d_rank$')] AS ranks,
           [*COLUMNS('^day\d_rank_inten$')] AS moves,
           split_part(regexp_replace(open_dt, '^[[:space:]]+|[[:space:]]+$', '', 'g'), '.', 1) AS digits
    FROM first_weeks
), dated AS (
    SELECT *,
           CASE WHEN regexp_full_match(digits, '[0-9]{8}') AND digits >= '0001'
                THEN try_strptime(digits, '%Y%m%d')::DATE
           END AS opened
    FROM packed
), weekends AS (
    SELECT *, [audiences[k] FOR k IN range(1, 8) IF isodow(opened + (k - 1)::INT) >= 6] AS weekend FROM dated
)
SELECT movie_cd, movie_nm, open_dt, COLUMNS('^day\d_audience$'), open_year, open_month,
       coalesce(list_sum(audiences), 0)::BIGINT AS week1_total,
       round_even(list_sum(screens) / nullif(list_count(screens), 0) * 100, 0) / 100 AS avg_screen_count,
       round_even(list_sum(shows) / nullif(list_count(shows), 0) * 100, 0) / 100 AS avg_show_count,
       round_even(list_sum(ranks) / nullif(list_count(ranks), 0) * 100, 0) / 100 AS avg_rank,
       round_even(list_sum(moves) / nullif(list_count(moves), 0) * 100, 0) / 100 AS rank_trend,
       CASE WHEN day1_audience > 0 THEN round_even(day7_audience / day1_audience * 10000, 0) / 10000
            ELSE 0
       END AS day_over_day_ratio,
       CASE WHEN week1_total > 0 THEN round_even(coalesce(list_sum(weekend), 0) / week1_total * 10000, 0) / 10000
            ELSE 0
       END AS weekend_ratio,
       target_audience
FROM weekends
