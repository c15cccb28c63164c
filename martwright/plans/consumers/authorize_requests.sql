-- uses: plans/consumers/grants
SELECT DISTINCT
    request_id,
    CASE
        WHEN request.role IS NULL THEN 'anonymous'
        WHEN NOT EXISTS (
            SELECT 1
            FROM grants
            WHERE grants.role = request.role AND list_contains(grants.tables, target_table)
        ) THEN 'no_table'
        WHEN covering.role IS NULL THEN 'no_operation'
        WHEN granted_columns IS NOT NULL
            AND len([name FOR name IN field_names IF list_contains(granted_columns, name)])
                < len(field_names) THEN 'no_column'
        WHEN claim = 'borough' AND borough_claim IS NULL THEN 'no_claim'
        WHEN claim = 'user' AND user_id_claim IS NULL THEN 'no_claim'
        ELSE 'allowed'
    END AS verdict
FROM api_requests AS request
LEFT JOIN grants AS covering
    ON covering.role = request.role
    AND list_contains(covering.tables, target_table)
    AND list_contains(covering.ops, op)
