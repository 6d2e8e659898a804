-- uses: mart_generation_queue
SELECT row_number() OVER (ORDER BY document_id DESC) AS sort_position, document_id, document_type_code,
    document_number, counterparty_short_name, counterparty_full_name, legal_entity_short_name,
    has_active_template, queue_reason, template_name, last_generated_at, last_generation_error
FROM mart_generation_queue
