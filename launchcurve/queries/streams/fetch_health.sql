-- Calls per day and outcome.
SELECT fetched_at::DATE AS fetch_day, outcome, count(*) AS calls, count(*) FILTER (attempt > 1) AS retries,
       sum(entries)::BIGINT AS entries
FROM {{judged_responses}}
GROUP BY ALL
