-- uses: plans/content/published_articles_view
WITH by_author AS (
    SELECT
        author_id,
        count(*) FILTER (is_published) AS published,
        list(struct_pack(id, title) ORDER BY created_at DESC, id DESC)
            FILTER (NOT is_published) AS drafts,
        list(struct_pack(id, is_published) ORDER BY created_at DESC, id DESC) AS everything
    FROM articles
    GROUP BY author_id
)
SELECT
    'drafts' AS read_name,
    row_number() OVER (ORDER BY published DESC, id) AS position,
    to_json(struct_pack(id, name, published, articles := drafts[2:4]))::VARCHAR AS document
FROM authors JOIN by_author ON author_id = id
WHERE drafts IS NOT NULL
UNION ALL
SELECT
    'archive',
    row_number() OVER (ORDER BY author_name, created_at DESC, id DESC) - 10 AS position,
    to_json(struct_pack(
        id, title, author := struct_pack(name := author_name, articles := everything[1:2])
    ))::VARCHAR
FROM published_articles_view JOIN by_author USING (author_id)
QUALIFY position > 0
