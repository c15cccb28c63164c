WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
),
worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
item_windows AS (
    SELECT id AS item_id, least(len(words), 10) AS size, unnest(list_transform(
        range(len(words) - least(len(words), 10) + 1),
        lambda skipped: array_to_string(words[skipped + 1:skipped + 10], ' '))) AS phrase
    FROM worded
    WHERE is_item AND len(words) > 0
),
document_words AS (
    SELECT id AS doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position
    FROM worded
    WHERE NOT is_item
),
document_windows AS (
    SELECT doc_id, position, list(word) OVER (
        PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM document_words
),
occurrences AS (
    SELECT doc_id, item_id, unnest(range(position, position + size)) AS hit
    FROM (
        SELECT doc_id, position, size, array_to_string(ahead[1:size], ' ') AS phrase
        FROM document_windows, (SELECT DISTINCT size FROM item_windows)
    ) JOIN item_windows USING (size, phrase)
),
found AS (
    SELECT
        doc_id,
        count(DISTINCT hit) AS n_hit,
        count(DISTINCT item_id) AS n_items,
        array_to_string(list_sort(list_distinct(list(item_id::VARCHAR))), ',') AS items
    FROM occurrences
    GROUP BY doc_id
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN found ON doc_id = id
WHERE NOT is_item
