SELECT
    id,
    name,
    coalesce((
        SELECT list(struct_pack(id, title, is_published) ORDER BY id)
        FROM articles
        WHERE author_id = authors.id
    ), []) AS articles
FROM authors
