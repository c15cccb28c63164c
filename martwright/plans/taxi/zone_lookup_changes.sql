-- uses: plans/taxi/pinned_trips
WITH compared AS (
    SELECT
        locationid AS zone_id,
        count(*) FILTER (NOT is_new) AS old_rows,
        count(*) FILTER (is_new) AS new_rows,
        count(DISTINCT [borough]) AS boroughs,
        count(DISTINCT [zone, service_zone]) AS labellings
    FROM (
        SELECT *, false AS is_new FROM zone_lookup
        UNION ALL
        SELECT *, true FROM zone_lookup_revised
    )
    WHERE locationid IS NOT NULL
    GROUP BY locationid
)
SELECT
    zone_id,
    CASE
        WHEN new_rows = 0 THEN 'removed'
        WHEN old_rows > 1 OR new_rows > 1 THEN 'repeated'
        WHEN old_rows = 0 THEN 'added'
        WHEN boroughs > 1 THEN 'moved'
        WHEN labellings > 1 THEN 'relabelled'
    END AS change,
    old_rows,
    new_rows,
    (SELECT count(*) FROM pinned_trips WHERE pulocationid = zone_id) AS trips
FROM compared
WHERE change IS NOT NULL
