SELECT * FROM document_status_history
QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY status_date DESC, status_history_id DESC) = 1
