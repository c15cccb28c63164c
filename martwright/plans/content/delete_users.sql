SELECT * FROM app_users
EXCEPT ALL
SELECT * FROM app_users WHERE role = 'guest' OR (NOT is_public AND dob < '1970-01-01')
