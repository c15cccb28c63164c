-- uses: plans/content/edited_articles
-- uses: plans/content/insert_articles
SELECT * FROM edited_articles
UNION ALL
SELECT * EXCLUDE (change_id) FROM insert_articles
