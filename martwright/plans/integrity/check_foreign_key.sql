SELECT link, missing_id, count(*) AS child_rows
FROM (
    SELECT 'pickup_zone' AS link, pulocationid AS missing_id
    FROM trip_records ANTI JOIN zone_lookup ON locationid = pulocationid
    UNION ALL
    SELECT 'dropoff_zone', dolocationid
    FROM trip_records ANTI JOIN zone_lookup ON locationid = dolocationid
    UNION ALL
    SELECT 'pickup_zone_revised', pulocationid
    FROM trip_records ANTI JOIN zone_lookup_revised ON locationid = pulocationid
    UNION ALL
    SELECT 'article_author', author_id
    FROM articles ANTI JOIN authors ON authors.id = author_id
)
WHERE missing_id IS NOT NULL
GROUP BY ALL
