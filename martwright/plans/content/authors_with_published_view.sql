-- uses: plans/content/published_articles_view
SELECT
    id,
    name,
    coalesce((
        SELECT list(struct_pack(id, title) ORDER BY created_at DESC, id DESC)
        FROM published_articles_view
        WHERE author_id = authors.id
    ), []) AS published_articles
FROM authors
