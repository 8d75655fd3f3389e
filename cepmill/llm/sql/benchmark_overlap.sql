WITH texts AS (
    SELECT doc_id, NULL AS item_id, doc_id AS text_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, row_number() OVER (), text FROM benchmark
), split AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words, len(words) AS n_words
    FROM texts
), words AS (
    SELECT
        doc_id, item_id, text_id, n_words,
        generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM split
), aligned AS (
    SELECT
        doc.doc_id, item.item_id, item.text_id, item.n_words, doc.place,
        doc.place - item.place AS shift,
        doc.place - row_number() OVER (
            PARTITION BY doc.doc_id, item.text_id, shift ORDER BY doc.place
        ) AS run
    FROM words AS doc JOIN words AS item USING (word)
    WHERE doc.doc_id IS NOT NULL AND item.doc_id IS NULL
), hits AS (
    SELECT * EXCLUDE (n_words), count(*) OVER (PARTITION BY doc_id, text_id, shift, run) AS length
    FROM aligned
    QUALIFY length >= least(13, n_words)
)
SELECT
    doc_id,
    n_words,
    count(DISTINCT place) AS n_hit,
    count(DISTINCT hits.item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT hits.item_id, ',' ORDER BY hits.item_id), ''))
        AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated,
    coalesce(max(length), 0) AS longest_match
FROM split LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id, n_words
