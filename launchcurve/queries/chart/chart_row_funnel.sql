-- Rows, and then films, left after each preprocessing step.
WITH typed AS {{typed_chart}}, films AS {{film_completeness}}, steps (step_no, step_name, kept) AS (
    SELECT 1, 'read', count(*) FROM typed
    UNION ALL SELECT 2, 'required', count(*) FROM typed WHERE has_required
    UNION ALL SELECT 3, 'dated', count(day_offset) FROM typed WHERE has_required
    UNION ALL SELECT 4, 'opened', count(*) FROM typed WHERE has_required AND day_offset >= 1
    UNION ALL SELECT 5, 'first_week', count(*) FROM typed WHERE has_required AND day_offset BETWEEN 1 AND 7
    UNION ALL SELECT 6, 'films', count(*) FROM films WHERE days_present > 0
    UNION ALL SELECT 7, 'complete', count(*) FROM films WHERE days_present = 7
    UNION ALL SELECT 8, 'labelled', count(*) FROM films WHERE status = 'complete'
)
SELECT *, CASE WHEN step_no IN (1, 6) THEN 0 ELSE lag(kept) OVER (ORDER BY step_no) - kept END AS lost
FROM steps
