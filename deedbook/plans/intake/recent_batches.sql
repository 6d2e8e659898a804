-- uses: batch_summary
SELECT load_batch_id, row_number() OVER (ORDER BY load_batch_id DESC) AS sort_position, source_file_name, load_status,
    CASE load_status WHEN 'VALIDATED' THEN 'Проверено' WHEN 'INVALID' THEN 'Есть ошибки' ELSE 'Импортировано' END
        AS status_label,
    total_rows, valid_rows, warning_rows, invalid_rows, uploaded_at, imported_at
FROM batch_summary
QUALIFY sort_position <= 7
