SELECT user_id, username, full_name, role_code, role_name, email, is_active, created_at
FROM app_users
LEFT JOIN (VALUES
    ('ADMIN', 'Администратор'), ('OPERATOR', 'Оператор'), ('MANAGER', 'Менеджер'), ('READONLY', 'Только просмотр'),
    ('SERVICE', 'Сервисный пользователь')
) AS roles(role_code, role_name) USING (role_code)
