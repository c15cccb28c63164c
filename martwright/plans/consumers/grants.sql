-- The consumers' grants. Without a list of columns, a grant covers all.
SELECT *
FROM (
    VALUES
        ('admin', ['taxi_zones', 'zone_daily_stats', 'payment_daily_stats', 'export_runs', 'users'],
            ['select', 'aggregate', 'insert', 'update', 'delete'], NULL, NULL),
        ('analyst', ['taxi_zones', 'zone_daily_stats', 'payment_daily_stats'],
            ['select', 'aggregate'], NULL, NULL),
        ('ops', ['export_runs'], ['select', 'aggregate'], NULL, NULL),
        ('kiosk', ['taxi_zones'], ['select'], ['zone_id', 'zone_name', 'borough'], 'borough'),
        ('underage_user', ['users'], ['select'], ['id', 'name', 'dob', 'is_public', 'role'],
            'user'),
        ('underage_user', ['users'], ['insert'], ['id', 'dob'], 'user')
) AS listed(role, tables, ops, granted_columns, claim)
