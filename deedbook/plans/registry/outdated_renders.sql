-- uses: mart_contract_status, mart_generation_queue, templates_in_use
SELECT document_id, document_number, document_type_code, legal_entity_id, current_status_code,
    good.template_id AS rendered_template_id, active.template_id AS active_template_id,
    good.generated_at, good.generated_file_path,
    document_id IN (SELECT document_id FROM mart_generation_queue) AS is_queued
FROM mart_contract_status
JOIN (
    SELECT * FROM document_generation_log
    WHERE generation_status_code = 'SUCCESS'
    QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY generated_at DESC, generation_id DESC) = 1
) AS good USING (document_id)
JOIN templates_in_use AS active USING (legal_entity_id, document_type_code)
WHERE is_actual AND NOT is_archived AND coalesce(current_status_code, '') NOT IN ('SIGNED', 'ARCHIVED')
    AND good.template_id <> active.template_id
