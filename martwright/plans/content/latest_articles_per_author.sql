SELECT
    id,
    name,
    coalesce((
        SELECT list(struct_pack(id, title, created_at) ORDER BY created_at DESC, id DESC)[:3]
        FROM articles
        WHERE author_id = authors.id
    ), []) AS latest_articles
FROM authors
