-- uses: plans/content/users_with_their_role
SELECT id, to_json(struct_pack(id, name, dob, is_public, user_roles))::VARCHAR AS document
FROM users_with_their_role
