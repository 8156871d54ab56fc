WITH texts AS (
    SELECT is_item, id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), items AS (
    SELECT id, words, least(len(words), 10) AS n FROM texts WHERE is_item AND len(words) > 0
), item_windows AS (
    SELECT id AS item_id, unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS passage
    FROM items
), document_windows AS (
    SELECT id, n, unnest(range(1, len(words) - n + 2)) AS start,
        unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS passage
    FROM texts, (SELECT DISTINCT n FROM items)
    WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        array_to_string(list_sort(list_distinct(list(item_id::VARCHAR))), ',') AS listed
    FROM (SELECT id, item_id, unnest(range(start, start + n)) AS word FROM document_windows JOIN item_windows USING (passage))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
