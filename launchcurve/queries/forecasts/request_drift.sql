-- The standard scores of the answerable requests, per model and feature.
WITH scores AS (
    SELECT model_id, generate_subscripts(features, 1) AS feature_pos,
           (unnest(features) - unnest(feature_mean)) / unnest(feature_std) AS z
    FROM {{answerable_requests}} JOIN model_configs USING (model_id)
)
SELECT model_id, feature, count(*) AS requests, avg(z) AS mean_z, stddev_pop(z) AS std_z,
       max(abs(z)) AS max_abs_z, count(*) FILTER (abs(z) > 3) AS far_count
FROM scores JOIN {{feature_positions}} USING (feature_pos)
GROUP BY ALL
