WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^[:space:]]+') AS words,
           list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^[:space:]]')) AS lines
    FROM documents
), phrases AS (
    SELECT row_no, unnest(range(1, len(words) - 1)) AS place,
           unnest(words[:-3]) AS first_word, unnest(words[2:-2]) AS second_word, unnest(words[3:]) AS third_word
    FROM texts WHERE len(words) >= 3
), repeated AS (
    SELECT row_no, place FROM phrases
    QUALIFY count(*) OVER (PARTITION BY row_no, first_word, second_word, third_word) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place + step) AS covered_words FROM repeated, range(3) AS steps(step) GROUP BY ALL
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[[:space:]]', '', 'g')) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered_words, 0) AS n_repeat_words, len(lines) AS n_lines,
           length(regexp_replace(whole, '[^\pL\pM]', '', 'g')) AS n_letters,
           len(regexp_extract_all(whole, '\p{Lu}')) AS n_capitals,
           len(list_filter(lines, lambda line: regexp_matches(line, '^[[:space:]]*[-*•][[:space:]]'))) AS n_bullets,
           len(list_filter(lines, lambda line: regexp_matches(line, '(\.\.\.|…)[[:space:]]*$'))) AS n_ellipses
    FROM texts LEFT JOIN covered USING (row_no)
), judged AS (
    SELECT *, n_words < 50 AS too_few_words, 100 * n_repeat_words > 50 * n_words AS repeated_phrases,
           n_words > 100000 AS too_many_words, word_chars < 3 * n_words AS short_words,
           word_chars > 12 * n_words AS long_words, 10 * n_symbols > n_words AS symbols,
           10 * n_dup_lines > 3 * n_lines AS repeated_lines, 2 * n_letters < word_chars AS few_letters,
           2 * n_capitals > n_letters AS shouting, 10 * n_bullets > 9 * n_lines AS bullet_lines,
           10 * n_ellipses > 3 * n_lines AS trailing_ellipses
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       too_few_words OR repeated_phrases AS base_failed,
       NOT (base_failed OR symbols OR few_letters)
           AND list_sum([too_many_words, short_words, long_words, repeated_lines, shouting, bullet_lines,
                         trailing_ellipses]) <= 1 AS kept,
       list_sum(list_transform(
           [too_few_words, repeated_phrases, too_many_words, short_words, long_words, symbols, repeated_lines,
            few_letters, shouting, bullet_lines, trailing_ellipses],
           lambda fails, place: fails::BIGINT << (place - 1)))::BIGINT AS failures,
       2 AS policy_version
FROM judged
