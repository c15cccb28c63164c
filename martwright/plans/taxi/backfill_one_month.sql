-- uses: plans/taxi/zone_stats_by_file_set
SELECT * EXCLUDE (file_set)
FROM zone_stats_by_file_set
WHERE file_set = if(month(day) = 2, 'pinned', 'without_february')
