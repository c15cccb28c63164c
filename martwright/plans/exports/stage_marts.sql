-- uses: plans/taxi/zone_daily_stats
-- uses: plans/taxi/payment_daily_stats
WITH retained(run_no, months) AS (
    VALUES (2, [2]), (3, [3]), (4, [1, 2]), (5, [2, 3]), (6, [1, 2, 3])
),
mart_rows AS (
    SELECT 'zone_daily_stats' AS origin, day, trips FROM zone_daily_stats
    UNION ALL SELECT 'payment_daily_stats', day, trips FROM payment_daily_stats
    UNION ALL SELECT 'taxi_zones', NULL, NULL FROM zone_lookup
)
SELECT run_no, mart, count(origin) AS row_count, sum(trips)::BIGINT AS trips
FROM (
    SELECT *, unnest(['taxi_zones', 'zone_daily_stats', 'payment_daily_stats']) AS mart
    FROM retained
)
LEFT JOIN mart_rows ON origin = mart AND (day IS NULL OR list_contains(months, month(day)))
GROUP BY run_no, mart
