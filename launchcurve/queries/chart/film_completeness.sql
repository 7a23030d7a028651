-- The opening days that each film has and lacks.
WITH films AS (
    SELECT movie_cd, list(DISTINCT day_offset) AS seen, count(DISTINCT open_dt) AS open_dates, count(audi_acc) AS totals
    FROM {{chart_clean}}
    GROUP BY movie_cd
), gaps AS (
    SELECT *, [k FOR k IN range(1, 8) IF NOT list_contains(seen, k)] AS lacking FROM films
)
SELECT movie_cd,
       (7 - len(lacking))::INT AS days_present,
       coalesce(array_to_string(lacking, ','), '') AS missing_days,
       open_dates,
       CASE WHEN days_present = 0 THEN 'no_first_week'
            WHEN days_present < 7 THEN 'incomplete'
            WHEN totals = 0 THEN 'no_target'
            ELSE 'complete'
       END AS status
FROM gaps
