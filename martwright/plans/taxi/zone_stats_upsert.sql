-- uses: plans/taxi/zone_stats_by_file_set
SELECT
    merged.* EXCLUDE (file_set),
    CASE
        WHEN earlier.trips IS NULL THEN 'inserted'
        WHEN earlier.trips < merged.trips THEN 'updated'
        ELSE 'kept'
    END AS action
FROM zone_stats_by_file_set AS merged
LEFT JOIN zone_stats_by_file_set AS earlier
    ON earlier.file_set = 'without_march'
    AND earlier.zone_id = merged.zone_id
    AND earlier.day = merged.day
WHERE merged.file_set = 'pinned'
