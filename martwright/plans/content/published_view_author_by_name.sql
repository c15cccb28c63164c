-- uses: plans/content/published_articles_view
SELECT id, title, author_name, matches, if(matches = 1, namesake, NULL) AS author
FROM published_articles_view
JOIN (
    SELECT name AS author_name, count(*) AS matches, any_value(struct_pack(id, name)) AS namesake
    FROM authors
    GROUP BY name
) USING (author_name)
