SELECT
    user_id_claim,
    (SELECT count(*) FROM app_users WHERE is_public OR id = user_id_claim) AS visible_rows,
    (SELECT count(*) FROM app_users WHERE id = user_id_claim AND is_public IS NOT true)
        AS own_hidden_rows
FROM (SELECT DISTINCT user_id_claim FROM api_requests WHERE role = 'underage_user')
WHERE user_id_claim IS NOT NULL
