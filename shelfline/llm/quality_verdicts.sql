-- Every measure of every document, and all quality rules at once, without a cascade.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS worded_lines
    FROM documents
), placed_words AS (
    SELECT number, unnest(range(len(words))) AS start, unnest(words) || ' ' AS word FROM texts
), word_windows AS (
    SELECT number, start,
        word || lead(word, 1) OVER onward || lead(word, 2) OVER onward || lead(word, 3) OVER onward
            || lead(word, 4) OVER onward || lead(word, 5) OVER onward || lead(word, 6) OVER onward
            || lead(word, 7) OVER onward AS phrase
    FROM placed_words
    WINDOW onward AS (PARTITION BY number ORDER BY start)
), repeated_windows AS (
    SELECT number, start FROM word_windows QUALIFY count(phrase) OVER (PARTITION BY number, phrase) > 1
), repeated_words AS (
    SELECT number, count(DISTINCT place) AS places
    FROM (SELECT number, unnest(range(start, start + 8)) AS place FROM repeated_windows)
    GROUP BY number
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(worded_lines) - len(list_distinct(worded_lines)) AS n_dup_lines,
    coalesce(places, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT base_failed
        AND word_chars BETWEEN 2 * n_words AND 15 * n_words
        AND 4 * n_symbols <= n_words
        AND 2 * len(regexp_extract_all(body, '\p{Lu}')) <= word_chars
        AND 100 * len(list_filter(words, lambda word: NOT regexp_matches(word, '\p{L}'))) <= 40 * n_words
        AND 2 * n_dup_lines <= len(worded_lines) AS kept
FROM texts LEFT JOIN repeated_words USING (number)
