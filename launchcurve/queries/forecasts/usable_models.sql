-- The metadata of the models that pass the check, and which of them is the newest.
SELECT model_configs.*, row_number() OVER (ORDER BY saved_at DESC, model_id DESC) = 1 AS is_newest
FROM model_configs JOIN {{model_bundle_check}} USING (model_id)
WHERE status = 'ok'
