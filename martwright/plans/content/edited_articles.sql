-- The original articles after all valid updates and deletes.
WITH updates AS (
    SELECT
        article_id AS id,
        arg_max(title, change_id) AS new_title,
        arg_max(author_id, change_id) AS new_author_id,
        arg_max(is_published, change_id) AS new_is_published,
        arg_max(created_at, change_id) AS new_created_at
    FROM article_changes
    WHERE op = 'update' AND (author_id IS NULL OR author_id IN (SELECT id FROM authors))
    GROUP BY article_id
)
SELECT
    id,
    coalesce(new_title, title) AS title,
    coalesce(new_author_id, author_id) AS author_id,
    coalesce(new_is_published, is_published) AS is_published,
    coalesce(new_created_at, created_at) AS created_at
FROM articles LEFT JOIN updates USING (id)
WHERE NOT EXISTS (SELECT 1 FROM article_changes WHERE op = 'delete' AND article_id = articles.id)
