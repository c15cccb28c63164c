SELECT id, name FROM authors WHERE id IN (SELECT author_id FROM articles WHERE is_published)
