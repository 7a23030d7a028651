-- Per measure, the raw values that are not numbers.
WITH raw AS (
    FROM daily_chart UNPIVOT INCLUDE NULLS
        (raw_text FOR measure_name IN (audi_cnt, audi_acc, scrn_cnt, show_cnt, chart_rank, rank_inten))
), parsed AS (
    FROM {{typed_chart}} UNPIVOT INCLUDE NULLS
        (number FOR measure_name IN (audi_cnt, audi_acc, scrn_cnt, show_cnt, chart_rank, rank_inten))
)
SELECT measure_name,
       count(line_no) AS row_count,
       count(line_no) FILTER (number IS NULL) AS null_count,
       count(line_no) FILTER (coalesce(raw_text, '') = '') AS absent_count,
       count(line_no) FILTER (number IS NULL AND raw_text <> '') AS junk_count
FROM unnest(['audi_cnt', 'audi_acc', 'scrn_cnt', 'show_cnt', 'chart_rank', 'rank_inten']) AS measures(measure_name)
LEFT JOIN (raw JOIN parsed USING (line_no, measure_name)) USING (measure_name)
GROUP BY measure_name
