-- Per requested model: requests by status, and answers that contradict their own first week.
SELECT model_id,
       count(*) AS requests,
       count(*) FILTER (status = 'missing_day') AS missing_day,
       count(*) FILTER (status = 'bad_date') AS bad_date,
       count(*) FILTER (status = 'no_model') AS no_model,
       count(*) FILTER (status = 'ok') AS answered,
       count(*) FILTER (forecast < week1_total) AS below_first_week,
       count(*) FILTER (lower_bound > upper_bound) AS band_inverted
FROM {{forecast_batch}}
GROUP BY model_id
