SELECT
    row_number() OVER (ORDER BY created_at DESC, id DESC) AS position,
    id,
    title,
    created_at,
    (SELECT struct_pack(id, name) FROM authors WHERE authors.id = author_id) AS author
FROM articles
WHERE is_published
