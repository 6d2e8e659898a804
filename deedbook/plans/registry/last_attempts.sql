SELECT * FROM document_generation_log
QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY generated_at DESC, generation_id DESC) = 1
