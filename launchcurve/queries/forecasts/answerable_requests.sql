-- The valid requests for usable models.
WITH featured AS {{request_features}}
SELECT *
FROM {{feature_vectors}}
JOIN (SELECT DISTINCT request_id, model_id FROM forecast_requests) USING (request_id)
SEMI JOIN {{usable_models}} USING (model_id)
