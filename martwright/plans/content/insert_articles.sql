WITH inserts AS (
    SELECT DISTINCT * FROM article_changes WHERE op = 'insert'
)
SELECT
    change_id,
    (SELECT coalesce(max(id), 0) FROM articles) + row_number() OVER (ORDER BY change_id) AS id,
    title,
    author_id,
    coalesce(is_published, false) AS is_published,
    coalesce(created_at, requested_at) AS created_at
FROM inserts
WHERE mutation_id NOT IN (
    SELECT mutation_id
    FROM inserts
    WHERE title IS NULL OR NOT EXISTS (SELECT 1 FROM authors WHERE authors.id = author_id)
)
