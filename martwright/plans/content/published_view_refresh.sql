-- uses: plans/content/merge_article_changes
SELECT
    author_id,
    count(*) FILTER (NOT is_fresh) AS stale_articles,
    count(*) FILTER (is_fresh) AS fresh_articles
FROM (SELECT *, false AS is_fresh FROM articles UNION ALL SELECT *, true FROM merge_article_changes)
WHERE is_published AND author_id IN (SELECT id FROM authors)
GROUP BY author_id
