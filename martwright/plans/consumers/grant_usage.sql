-- uses: plans/consumers/judged_requests
SELECT role, target_table, op, count(request_id) AS requests, max(requested_at) AS last_used_at
FROM (
    SELECT role, target_table, unnest(ops) AS op
    FROM (SELECT role, unnest(grants.tables) AS target_table, ops FROM grants)
)
LEFT JOIN (SELECT * FROM judged_requests WHERE verdict = 'allowed') USING (role, target_table, op)
GROUP BY ALL
