-- An answer or a reason for each request.
WITH asked AS (SELECT *, request_id AS id FROM {{answerable_requests}}), answers AS (
    SELECT request_id, strftime(opening_date, '%a') AS open_weekday, week1_total, 100 * weekend_ratio AS weekend_pct,
           forecast, forecast / 10000 AS forecast_10k, lower_bound, upper_bound
    FROM asked JOIN {{network_forecasts}} USING (id, model_id)
)
SELECT request_id, model_id,
       IF(status = 'ok' AND answers.request_id IS NULL, 'no_model', status) AS status,
       answers.* EXCLUDE (request_id)
FROM (SELECT DISTINCT request_id, model_id FROM forecast_requests)
JOIN {{request_features}} USING (request_id)
LEFT JOIN answers USING (request_id)
