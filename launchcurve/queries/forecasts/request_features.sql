-- Each request's status, and the features of the valid ones.
WITH stripped AS (
    SELECT DISTINCT *, [day1, day2, day3, day4, day5, day6, day7] AS days,
           replace(regexp_replace(open_date, '^[[:space:]]+|[[:space:]]+$', '', 'g'), '-', '') AS digits
    FROM forecast_requests
), judged AS (
    SELECT *,
           CASE WHEN coalesce(open_date, '') = '' THEN requested_at::DATE
                WHEN regexp_full_match(digits, '[0-9]{8}') AND digits >= '0001'
                THEN try_strptime(digits, '%Y%m%d')::DATE
           END AS opened,
           CASE WHEN list_count(days) < 7 THEN 'missing_day' WHEN opened IS NULL THEN 'bad_date' ELSE 'ok' END AS status
    FROM stripped
), weekends AS (
    SELECT *, list_sum([days[k] FOR k IN range(1, 8) IF isodow(opened + (k - 1)::INT) >= 6]) AS weekend
    FROM judged
    WHERE status = 'ok'
), derived AS (
    SELECT request_id, opened AS opening_date, COLUMNS('^(day\d)$') AS '\1_audience',
           year(opened)::INT AS open_year, month(opened)::INT AS open_month,
           list_sum(days)::BIGINT AS week1_total,
           IF(isfinite(avg_screen), avg_screen, 600) AS avg_screen_count,
           IF(isfinite(avg_show), avg_show, 2500) AS avg_show_count,
           IF(isfinite(avg_rank), avg_rank, 3) AS avg_rank,
           IF(isfinite(rank_trend), rank_trend, 0) AS rank_trend,
           IF(day1 > 0, round_even(day7 / day1 * 10000, 0) / 10000, 0) AS day_over_day_ratio,
           IF(week1_total > 0, round_even(weekend / week1_total * 10000, 0) / 10000, 0) AS weekend_ratio
    FROM weekends
)
SELECT request_id, status, derived.* EXCLUDE (request_id) FROM judged LEFT JOIN derived USING (request_id)
