WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), repeated_windows AS (
    SELECT doc_id, start
    FROM (SELECT doc_id, unnest(range(1, len(words) - 6)) AS start,
              unnest([array_to_string(words[i:i + 7], ' ') FOR i IN range(1, len(words) - 6)]) AS passage
          FROM texts)
    QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT word) AS n
    FROM (SELECT doc_id, unnest(range(start, start + 8)) AS word FROM repeated_windows)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT base_failed
        AND word_chars BETWEEN 2 * n_words AND 15 * n_words
        AND 4 * n_symbols <= n_words
        AND 2 * len(regexp_extract_all(whole, '\p{Lu}')) <= word_chars
        AND 2 * len(regexp_extract_all(whole, '[0-9]')) <= word_chars
        AND 2 * n_dup_lines <= len(lines) AS kept
FROM texts LEFT JOIN repeats USING (doc_id)
