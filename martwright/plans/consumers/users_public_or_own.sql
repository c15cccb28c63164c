SELECT *
FROM app_users
WHERE is_public OR id = (SELECT coalesce(min(id), 0) FROM app_users WHERE NOT is_public)
