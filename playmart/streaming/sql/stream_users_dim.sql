-- uses: users_dim
SELECT * FROM users_dim
