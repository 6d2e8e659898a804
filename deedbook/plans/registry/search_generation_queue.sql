-- uses: mart_generation_queue
SELECT search_text, document_id,
    row_number() OVER (PARTITION BY search_text ORDER BY document_id DESC) AS sort_position,
    document_number, document_type_code, legal_entity_short_name, counterparty_short_name, template_name,
    has_active_template, last_generation_status_code, queue_reason, last_generation_error
FROM mart_generation_queue, (VALUES
    ('retry ПОВРЕЖДЕН', ['retry', 'поврежден']), ('влн not_generated', ['влн', 'not_generated'])
) AS searches(search_text, words)
WHERE list_bool_and([
    contains(replace(lower(concat_ws(' ', document_number, document_type_code, legal_entity_short_name,
        counterparty_short_name, template_name, last_generation_status_code, queue_reason, last_generation_error)),
        'ё', 'е'), word)
    FOR word IN words])
