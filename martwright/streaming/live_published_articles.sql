-- uses: plans/content/edited_articles
SELECT
    (row_number() OVER (ORDER BY created_at DESC, id DESC))::INTEGER AS position,
    id,
    title,
    created_at
FROM edited_articles
WHERE is_published
QUALIFY position <= 5
