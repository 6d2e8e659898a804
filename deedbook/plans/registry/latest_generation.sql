-- uses: last_attempts
SELECT document_id, generation_id, generation_status_code, generated_file_name, generated_file_path, generated_at,
    username AS generated_by
FROM last_attempts LEFT JOIN app_users ON user_id = last_attempts.generated_by
