-- The chart after each stored list has been replaced by the latest usable answer that differs from it.
WITH answered AS (
    SELECT *, replace(regexp_replace(chart_date, '^[[:space:]]+|[[:space:]]+$', '', 'g'), '-', '') AS digits,
           CASE WHEN regexp_full_match(digits, '[0-9]{8}') AND digits >= '0001'
                THEN try_strptime(digits, '%Y%m%d')::DATE
           END AS day
    FROM {{response_flatten}}
), latest AS (
    SELECT * FROM answered WHERE day IS NOT NULL
    QUALIFY response_id = max(response_id) OVER (PARTITION BY market_id, day)
), stored AS (
    SELECT daily_chart.*, typed.chart_date AS day FROM daily_chart JOIN {{typed_chart}} AS typed USING (line_no)
), sides AS (
    SELECT *, [coalesce(field, '') FOR field IN [movie_nm, open_dt, audi_cnt, audi_acc, scrn_cnt, show_cnt,
                                                 chart_rank, rank_inten, movie_cd]] AS texts
    FROM (FROM stored UNION ALL BY NAME FROM latest)
), revised AS (
    SELECT market_id, day FROM sides GROUP BY ALL
    HAVING list(texts ORDER BY line_no) FILTER (line_no IS NOT NULL)
        <> list(texts ORDER BY list_pos) FILTER (line_no IS NULL)
)
SELECT line_no, market_id, NULL::BIGINT AS response_id, stored.* EXCLUDE (line_no, market_id, day)
FROM stored ANTI JOIN revised USING (market_id, day)
UNION ALL BY NAME
SELECT (SELECT max(line_no) FROM daily_chart) + row_number() OVER (ORDER BY market_id, day, list_pos) AS line_no,
       digits AS chart_date, latest.* EXCLUDE (chart_date, list_pos, digits, day)
FROM latest SEMI JOIN revised USING (market_id, day)
