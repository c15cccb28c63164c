-- uses: plans/consumers/served_totals
SELECT DISTINCT request_id, table_name IS NOT NULL AS allowed, row_count, trips, amount
FROM api_requests
LEFT JOIN served_totals
    ON table_name = target_table
    AND (
        role = 'admin'
        OR (role = 'ops' AND table_name = 'export_runs')
        OR (role = 'analyst' AND table_name NOT IN ('export_runs', 'users'))
    )
WHERE op = 'aggregate'
