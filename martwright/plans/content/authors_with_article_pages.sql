WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY author_id ORDER BY created_at DESC, id DESC) AS place
    FROM articles
),
article_pages AS (
    SELECT
        author_id,
        (place + 99) // 100 AS page,
        list(struct_pack(id, title, is_published) ORDER BY place) AS entries
    FROM numbered
    GROUP BY ALL
)
SELECT id, name, coalesce(page, 1) AS page, coalesce(entries, []) AS articles
FROM authors LEFT JOIN article_pages ON author_id = id
