-- uses: document_parties, last_attempts, templates_in_use
SELECT doc.* EXCLUDE (kpp, ogrn, is_actual, is_archived),
    template.template_id, template_name, template_path, template_version,
    generation_status_code AS last_generation_status_code, generated_at AS last_generated_at,
    generated_file_name AS last_generated_file_name, generated_file_path AS last_generated_file_path,
    error_message AS last_generation_error,
    IF(generation_id IS NULL, 'NOT_GENERATED', 'RETRY_REQUIRED') AS queue_reason,
    coalesce(template.is_active, false) AS has_active_template,
    TIMESTAMP '2026-01-01' AS mart_updated_at
FROM document_parties AS doc
LEFT JOIN last_attempts USING (document_id)
LEFT JOIN templates_in_use AS template USING (legal_entity_id, document_type_code)
WHERE is_actual AND NOT is_archived AND coalesce(generation_status_code, 'ERROR') = 'ERROR'
