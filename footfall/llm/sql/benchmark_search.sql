WITH texts AS (
    SELECT false AS is_query, doc_id AS id, text FROM documents
    UNION ALL SELECT true, item_id, text FROM benchmark
),
terms AS (
    SELECT is_query, id, term, count(*) AS tf
    FROM texts, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS found(term)
    GROUP BY ALL
),
postings AS (SELECT id AS doc_id, term, tf FROM terms WHERE NOT is_query),
lengths AS (SELECT doc_id, sum(tf) AS n FROM postings GROUP BY doc_id),
corpus AS (SELECT count(*) AS documents, sum(n) AS total FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * documents + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings, corpus GROUP BY term, documents
),
scores AS (
    SELECT asked.id AS item_id, doc_id, sum(
        asked.tf * w * ((1000000000 * postings.tf) // (1000 * postings.tf + 8 * (25 + (75 * n * documents) // total)))
    )::BIGINT AS score
    FROM terms AS asked JOIN postings USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), corpus
    WHERE asked.is_query
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 10
