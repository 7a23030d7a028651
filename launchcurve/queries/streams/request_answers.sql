-- One answer for each request.
SELECT request_id, model_id, status, week1_total, forecast, lower_bound, upper_bound FROM {{forecast_batch}}
