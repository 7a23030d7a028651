-- Pooled accuracy per set and opening period.
WITH dated AS (
    SELECT split_name, actual, miss,
           unnest(['all', open_year::VARCHAR, printf('%d-%02d', open_year, open_month)]) AS period
    FROM {{counted_scores}} JOIN first_weeks USING (movie_cd)
)
SELECT split_name, period,
       count(*) AS scores,
       avg(abs(miss)) AS mae,
       coalesce(100 * avg(abs(miss) / actual) FILTER (actual <> 0), 0) AS mape,
       IF(count(DISTINCT actual) = 1, 0, 1 - avg(miss * miss) / var_pop(actual)) AS r2,
       -avg(miss) AS bias
FROM dated
GROUP BY ALL
