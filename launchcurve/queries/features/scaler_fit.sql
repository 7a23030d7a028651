-- Mean and population deviation of each feature over the usable films.
WITH featured AS {{feature_table}}, observed AS (
    SELECT unnest(features) AS number, generate_subscripts(features, 1) AS feature_pos
    FROM {{feature_vectors}}
    WHERE target_audience >= 0
)
SELECT feature_pos::INT AS feature_pos, feature, count(*) AS films, avg(number) AS mean_value,
       CASE WHEN count(DISTINCT number) = 1 THEN 1e-8 ELSE stddev_pop(number) END AS std_value,
       count(DISTINCT number) = 1 AS is_constant
FROM observed JOIN {{feature_positions}} USING (feature_pos)
GROUP BY ALL
