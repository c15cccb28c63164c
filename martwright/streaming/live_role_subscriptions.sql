-- uses: plans/consumers/authorize_requests
-- uses: streaming/live_run_status
WITH subscriptions AS (
    SELECT DISTINCT request_id, verdict, role, target_table, user_id_claim
    FROM api_requests JOIN authorize_requests USING (request_id)
    WHERE op = 'select' AND target_table IN ('export_runs', 'users')
),
callers AS (
    SELECT DISTINCT role, user_id_claim
    FROM subscriptions
    WHERE verdict = 'allowed' AND target_table = 'users'
),
seen AS (
    SELECT callers.*, list(id ORDER BY is_public NULLS LAST, id NULLS LAST)[1:5] AS ids
    FROM callers JOIN app_users ON callers.role = 'admin' OR is_public OR id = user_id_claim
    GROUP BY ALL
)
SELECT
    request_id,
    verdict,
    CASE WHEN verdict = 'allowed' AND target_table = 'export_runs' THEN coalesce((
        SELECT list(struct_pack(run_id, status, rows_loaded) ORDER BY position) FROM live_run_status
    ), []) END AS runs,
    CASE WHEN verdict = 'allowed' AND target_table = 'users' THEN coalesce(ids, []) END AS user_ids
FROM subscriptions
LEFT JOIN seen
    ON seen.role = subscriptions.role
    AND seen.user_id_claim IS NOT DISTINCT FROM subscriptions.user_id_claim
