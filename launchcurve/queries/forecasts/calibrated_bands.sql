-- Per size of opening week, the middle 90% of validation misses, and the test misses within them.
WITH misses AS (
    SELECT length(greatest(week1_total, 0)::BIGINT::VARCHAR) AS week1_digits, split_name,
           ln(1 + actual) - greatest(pred_log, 0) AS log_miss
    FROM {{counted_scores}} JOIN {{feature_table}} USING (movie_cd)
), bands AS (
    SELECT week1_digits, quantile_cont(log_miss, 0.05) AS low, quantile_cont(log_miss, 0.95) AS high
    FROM misses
    WHERE split_name = 'val'
    GROUP BY ALL
)
SELECT week1_digits,
       count(*) FILTER (split_name = 'val') AS val_scores,
       exp(low) AS low_factor,
       exp(high) AS high_factor,
       count(*) FILTER (split_name = 'test') AS test_scores,
       avg((log_miss BETWEEN low AND high)::INT) FILTER (split_name = 'test') AS test_coverage
FROM misses LEFT JOIN bands USING (week1_digits)
GROUP BY ALL
