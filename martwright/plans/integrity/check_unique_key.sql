SELECT key_name, key_value, count(*) AS row_count
FROM (
    SELECT 'zone_lookup_revised.locationid' AS key_name, locationid::VARCHAR AS key_value
    FROM zone_lookup_revised
    UNION ALL SELECT 'authors.name', name FROM authors
    UNION ALL SELECT 'articles.id', id::VARCHAR FROM articles
    UNION ALL SELECT 'app_users.id', id::VARCHAR FROM app_users
    UNION ALL SELECT 'app_roles.role', role FROM app_roles
)
GROUP BY ALL
HAVING count(key_value) > 1
