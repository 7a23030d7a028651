-- Every chart row with its dates and measures parsed.
WITH stripped AS (
    SELECT line_no, market_id, movie_cd, nullif(movie_nm, '') AS movie_nm,
           movie_cd <> '' AND open_dt <> '' AS identified,
           regexp_replace(COLUMNS('_(date|dt|cnt|acc|rank|inten)$'), '^[[:space:]]+|[[:space:]]+$', '', 'g')
    FROM daily_chart
), parsed AS (
    SELECT line_no, market_id, movie_cd, movie_nm, identified,
           CASE WHEN regexp_full_match(replace(COLUMNS('_(date|dt)$'), '-', ''), '[0-9]{8}')
                     AND replace(COLUMNS('_(date|dt)$'), '-', '') >= '0001'
                THEN try_strptime(replace(COLUMNS('_(date|dt)$'), '-', ''), '%Y%m%d')::DATE
           END,
           CASE WHEN regexp_full_match(COLUMNS('_(cnt|acc|rank|inten)$'),
                                       '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND abs(try_cast(COLUMNS('_(cnt|acc|rank|inten)$') AS DOUBLE)) < 1e15
                THEN try_cast(COLUMNS('_(cnt|acc|rank|inten)$') AS DOUBLE)
           END
    FROM stripped
)
SELECT * EXCLUDE (identified),
       identified AND audi_cnt IS NOT NULL AS has_required,
       (chart_date - open_dt + 1)::INT AS day_offset
FROM parsed
