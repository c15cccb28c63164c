-- uses: plans/taxi/zone_daily_stats
SELECT
    locationid AS zone_id,
    zone AS zone_name,
    borough,
    {'days': coalesce(day_count, 0), 'trips': trips, 'total_revenue': revenue, 'last_day': latest}
        AS totals
FROM zone_lookup
LEFT JOIN (
    SELECT
        zone_id AS locationid,
        count(*) AS day_count,
        sum(trips)::BIGINT AS trips,
        sum(total_revenue)::DECIMAL(24, 2) AS revenue,
        max(day) AS latest
    FROM zone_daily_stats
    GROUP BY ALL
) USING (locationid)
