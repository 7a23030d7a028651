-- The number of rows that each report has for each search and stage.
WITH stages AS (
    SELECT search_id, stage, count(*) AS trials FROM trial_log WHERE isfinite(val_mae) GROUP BY ALL
), boxes AS (
    SELECT search_id, stage, count(*) AS box_rows FROM {{trial_box_stats}} GROUP BY ALL
), cells AS (
    SELECT search_id, stage, count(*) AS cell_rows FROM {{trial_pair_means}} GROUP BY ALL
)
SELECT search_id, stage,
       unnest(['trial_box_stats', 'trial_pair_means', 'trial_leaderboard', 'param_importance', 'trial_profiles'])
           AS report,
       trials,
       unnest([box_rows, cell_rows, least(trials, 10), 5, trials]) AS row_count
FROM stages JOIN boxes USING (search_id, stage) JOIN cells USING (search_id, stage)
