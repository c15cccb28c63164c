-- The marts that a first export builds if it accepts all files, and whether it publishes them.
-- uses: plans/exports/ingested_files
-- uses: plans/exports/load_zone_lookup_once
-- uses: plans/taxi/zone_stats_by_file_set
WITH payment_days AS (
    SELECT count(*) AS trips, round(sum(amount), 2) AS amount
    FROM pinned_trips
    WHERE file_month <> ''
    GROUP BY day, if(payment_type BETWEEN 1 AND 6, payment_type, 0)
),
marts(mart, row_count, sound_rows, trips, amount) AS (
    SELECT
        'taxi_zones',
        count(*),
        count(DISTINCT zone_id) FILTER (borough IS NOT NULL AND zone_name IS NOT NULL),
        NULL,
        NULL
    FROM load_zone_lookup_once
    UNION ALL
    SELECT 'zone_daily_stats', count(*), count(total_revenue), sum(trips), sum(total_revenue)
    FROM zone_stats_by_file_set
    WHERE file_set = 'pinned'
    UNION ALL
    SELECT 'payment_daily_stats', count(*), count(amount), sum(trips), sum(amount) FROM payment_days
)
SELECT
    *,
    (SELECT count(*) = 3 FROM ingested_files) AS is_staged,
    (SELECT count(*) = 3 FROM ingested_files)
        AND bool_and(row_count > 0 AND sound_rows = row_count) OVER () AS is_published
FROM marts
