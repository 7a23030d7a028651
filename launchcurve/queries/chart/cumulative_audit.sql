-- Days whose running total is not the previous day's plus their own admissions.
WITH kept AS (
    SELECT market_id, movie_cd, chart_date, trunc(audi_cnt)::BIGINT AS audi_cnt, trunc(audi_acc)::BIGINT AS audi_acc
    FROM {{chart_clean}}
    QUALIFY row_number() OVER (PARTITION BY market_id, movie_cd, chart_date ORDER BY line_no) = 1
)
SELECT today.*,
       earlier.audi_acc AS previous_acc,
       today.audi_acc - earlier.audi_acc - today.audi_cnt AS discrepancy,
       today.audi_acc < earlier.audi_acc AS fell
FROM kept AS today
JOIN kept AS earlier
  ON today.market_id = earlier.market_id AND today.movie_cd = earlier.movie_cd
     AND today.chart_date = earlier.chart_date + 1
WHERE discrepancy <> 0
