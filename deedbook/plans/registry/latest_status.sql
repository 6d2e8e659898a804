-- uses: last_events
SELECT document_id, status_history_id, status_code AS current_status_code,
    status_code IN ('SIGNED', 'ARCHIVED') AS is_final_status, delivery_channel_code,
    status_date AS last_status_date, username AS status_changed_by, comment AS status_comment
FROM last_events LEFT JOIN app_users ON user_id = changed_by
