-- uses: plans/consumers/judged_requests
WITH outcomes AS (
    SELECT
        *,
        CASE
            WHEN verdict <> 'allowed' THEN verdict
            WHEN user_id_claim IN (SELECT id FROM app_users) THEN 'exists'
            WHEN row_number() OVER (PARTITION BY verdict, user_id_claim ORDER BY request_id) > 1
                THEN 'exists'
            ELSE 'inserted'
        END AS outcome
    FROM judged_requests
    WHERE role = 'underage_user' AND op = 'insert' AND target_table = 'users'
)
SELECT
    request_id,
    outcome,
    if(outcome = 'inserted', user_id_claim, NULL) AS id,
    if(outcome = 'inserted', new_dob, NULL) AS dob
FROM outcomes
