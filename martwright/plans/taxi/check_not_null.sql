-- uses: plans/taxi/payment_daily_stats
WITH zone_days AS (
    SELECT locationid AS zone_id, day, count(*) AS trips, sum(amount) AS total_revenue
    FROM pinned_trips JOIN zone_lookup_revised ON locationid = pulocationid
    GROUP BY ALL
),
filled AS (
    SELECT
        'taxi_zones' AS mart,
        unnest(['zone_id', 'borough', 'zone_name']) AS column_name,
        count(*) AS row_count,
        unnest([count(locationid), count(borough), count(zone)]) AS filled_rows
    FROM zone_lookup_revised
    UNION ALL
    SELECT
        'zone_daily_stats',
        unnest(['zone_id', 'day', 'trips', 'total_revenue']),
        count(*),
        unnest([count(zone_id), count(day), count(trips), count(total_revenue)])
    FROM zone_days
    UNION ALL
    SELECT
        'payment_daily_stats',
        unnest(['payment_type', 'day', 'trips', 'total_amount']),
        count(*),
        unnest([count(payment_type), count(day), count(trips), count(total_amount)])
    FROM payment_daily_stats
)
SELECT mart, column_name, row_count, row_count - filled_rows AS null_rows, null_rows = 0 AS passed
FROM filled
