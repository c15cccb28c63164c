-- uses: plans/exports/staged_totals
SELECT
    pulocationid AS pu_zone_id,
    dolocationid AS do_zone_id,
    day,
    count(*) AS trips,
    round(sum(coalesce(amount, 0)), 2)::DECIMAL(14, 2) AS total_revenue
FROM pinned_trips
WHERE file_month <> ''
    AND pulocationid IN (SELECT locationid FROM zone_lookup)
    AND dolocationid IN (SELECT locationid FROM zone_lookup)
    AND (SELECT bool_and(is_published) FROM staged_totals)
GROUP BY ALL
