SELECT
    id,
    title,
    created_at,
    author_id,
    (SELECT name FROM authors WHERE authors.id = author_id) AS author_name
FROM articles
WHERE is_published AND author_id IN (SELECT id FROM authors)
