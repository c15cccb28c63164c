-- All columns of every user, with the matching role rows counted, and nested if there is one.
SELECT
    *,
    (SELECT count(*) FROM app_roles WHERE app_roles.role = app_users.role) AS matches,
    (
        SELECT any_value(struct_pack(role, label))
        FROM app_roles
        WHERE app_roles.role = app_users.role
        HAVING count(*) = 1
    ) AS user_roles
FROM app_users
