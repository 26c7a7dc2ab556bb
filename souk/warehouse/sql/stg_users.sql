-- Users with an id and an e-mail.
SELECT user_id, name, email, phone, city, gender, created_at
FROM src_users
WHERE user_id IS NOT NULL AND email IS NOT NULL
