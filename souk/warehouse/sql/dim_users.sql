SELECT user_id AS user_key, user_id, name, email, city, gender, created_at
FROM stg_users
