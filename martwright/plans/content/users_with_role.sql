-- uses: plans/content/users_with_their_role
SELECT id, name, role, matches, user_roles FROM users_with_their_role
