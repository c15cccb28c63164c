-- The rows of each served table, and the sums of the two fact marts.
-- uses: plans/taxi/zone_daily_stats
-- uses: plans/taxi/payment_daily_stats
-- uses: plans/monitoring/run_ledger
SELECT
    'zone_daily_stats' AS table_name,
    count(*) AS row_count,
    sum(trips)::BIGINT AS trips,
    sum(total_revenue)::DECIMAL(24, 2) AS amount
FROM zone_daily_stats
UNION ALL
SELECT 'payment_daily_stats', count(*), sum(trips)::BIGINT, sum(total_amount)::DECIMAL(24, 2)
FROM payment_daily_stats
UNION ALL SELECT 'taxi_zones', count(*), NULL, NULL FROM zone_lookup
UNION ALL SELECT 'export_runs', count(*), NULL, NULL FROM run_ledger
UNION ALL SELECT 'users', count(*), NULL, NULL FROM app_users
