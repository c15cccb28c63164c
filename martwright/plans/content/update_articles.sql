SELECT
    id,
    title,
    author_id,
    true AS is_published,
    TIMESTAMPTZ '2024-04-01 00:00:00+00' AS created_at,
    true AS affected
FROM articles
WHERE NOT is_published AND created_at < '2023-07-01 00:00:00+00'
UNION ALL
SELECT *, false FROM articles WHERE is_published OR created_at >= '2023-07-01 00:00:00+00'
