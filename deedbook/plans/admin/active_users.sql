SELECT user_id, row_number() OVER (ORDER BY full_name, username, user_id) AS sort_position, username, full_name,
    IF(role_code IN ('ADMIN', 'OPERATOR', 'MANAGER', 'READONLY', 'SERVICE'), role_code, '') AS role_code
FROM app_users
WHERE is_active
