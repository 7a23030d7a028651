-- The usable models ranked on the labelled archive.
WITH scored AS (
    SELECT *, target_audience AS actual, target_audience - forecast AS miss
    FROM {{archive_forecasts}}
    WHERE target_audience >= 0
)
SELECT model_id,
       (row_number() OVER (ORDER BY avg(abs(miss)), model_id))::INT AS place,
       count(*) AS films,
       avg(abs(miss)) AS mae,
       coalesce(100 * avg(abs(miss) / actual) FILTER (actual <> 0), 0) AS mape,
       IF(count(DISTINCT actual) = 1, 0, 1 - avg(miss * miss) / var_pop(actual)) AS r2,
       any_value(test_performance.mape) AS claimed_mape,
       count(*) FILTER (lower_bound <= actual AND actual <= upper_bound) / count(*) AS band_coverage
FROM scored JOIN model_configs USING (model_id)
GROUP BY model_id
