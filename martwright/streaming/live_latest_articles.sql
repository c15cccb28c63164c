SELECT
    (row_number() OVER (ORDER BY created_at DESC, id DESC))::INTEGER AS position,
    id,
    title,
    is_published
FROM articles
QUALIFY position <= 5
