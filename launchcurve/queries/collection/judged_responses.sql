-- Each response once, with its outcome and its list as JSON.
WITH documents AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM chart_responses
), lists AS (
    SELECT *,
           json_type(document, '$.boxOfficeResult') AS envelope,
           json_extract(document, '$.boxOfficeResult.dailyBoxOfficeList[*]') AS items
    FROM documents
)
SELECT response_id, market_id, chart_date, fetched_at, attempt, items,
       CASE WHEN http_status IS NULL THEN 'no_reply'
            WHEN http_status >= 400 THEN 'http_error'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN coalesce(envelope, 'NULL') = 'NULL' THEN 'no_envelope'
            WHEN list_distinct([coalesce(json_type(item), 'NULL') FOR item IN items]) = ['OBJECT'] THEN 'ok'
            ELSE 'empty'
       END AS outcome,
       CASE WHEN outcome = 'ok' THEN len(items) ELSE 0 END::INT AS entries
FROM lists
