WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, NULL AS item_id, text FROM documents
          UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark)
), widths AS (
    SELECT list(DISTINCT least(len(words), 13)) AS widths FROM texts WHERE doc_id IS NULL AND len(words) > 0
), windows AS (
    SELECT doc_id, item_id, width, unnest(range(len(words) - width + 1)) AS place,
           unnest(list_transform(range(len(words) - width + 1),
                                 lambda i: array_to_string(words[i + 1 : i + width], ' '))) AS phrase
    FROM (SELECT *, unnest((SELECT widths FROM widths)) AS width FROM texts)
    WHERE doc_id IS NOT NULL OR width = least(len(words), 13)
), hits AS (
    SELECT doc.doc_id, item.item_id, unnest(range(doc.place, doc.place + doc.width)) AS word
    FROM windows AS doc JOIN windows AS item USING (phrase)
    WHERE doc.doc_id IS NOT NULL AND item.doc_id IS NULL
), found AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN found USING (doc_id)
WHERE doc_id IS NOT NULL
