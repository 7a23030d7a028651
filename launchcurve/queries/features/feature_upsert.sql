-- The feature table after a collection run, compared with the one before.
WITH extended AS {{extended_chart}},
before AS {{chart_to_features}},
after AS (WITH daily_chart AS (FROM extended) SELECT * FROM {{chart_to_features}})
SELECT *,
       CASE WHEN movie_cd NOT IN (SELECT movie_cd FROM before) THEN 'inserted'
            WHEN movie_cd IN (SELECT movie_cd FROM (FROM after EXCEPT FROM before)) THEN 'updated'
            ELSE 'unchanged'
       END AS merge_action
FROM after
