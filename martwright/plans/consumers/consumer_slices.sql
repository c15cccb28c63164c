-- uses: plans/consumers/served_totals
WITH shapes(table_name, column_names, roles) AS (
    VALUES
        ('taxi_zones', ['borough', 'service_zone', 'zone_id', 'zone_name'], ['admin', 'analyst']),
        ('zone_daily_stats',
            ['avg_distance_km', 'avg_tip_pct', 'day', 'total_revenue', 'trips', 'zone_id'],
            ['admin', 'analyst']),
        ('payment_daily_stats', ['day', 'payment_type', 'total_amount', 'trips'],
            ['admin', 'analyst']),
        ('export_runs', ['error', 'finished_at', 'rows_loaded', 'run_id', 'started_at', 'status'],
            ['admin', 'ops'])
)
SELECT unnest(roles) AS role, table_name, column_names, row_count, true AS may_aggregate
FROM shapes JOIN served_totals USING (table_name)
UNION ALL
SELECT 'kiosk', 'taxi_zones', ['borough', 'zone_id', 'zone_name'], count(*), false
FROM zone_lookup
WHERE borough = 'Velmark'
