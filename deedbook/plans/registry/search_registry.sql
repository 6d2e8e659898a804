-- uses: mart_contract_status
SELECT search_text, document_id,
    row_number() OVER (PARTITION BY search_text ORDER BY document_id DESC) AS sort_position,
    document_number, document_type_code, legal_entity_short_name, counterparty_short_name, counterparty_full_name, inn,
    current_status_code, delivery_channel_code, last_status_date, generation_status_code, generated_file_name,
    generated_file_path, is_generated, requires_action
FROM mart_contract_status, (VALUES
    ('УЧЕТ signed', ['учет', 'signed']), ('тёс -дс- .pdf', ['тес', '-дс-', '.pdf']), ('100%', ['100%'])
) AS searches(search_text, words)
WHERE list_bool_and([
    contains(replace(lower(concat_ws(' ', document_number, document_type_code, legal_entity_short_name,
        counterparty_short_name, counterparty_full_name, inn, current_status_code, delivery_channel_code,
        generation_status_code, generated_file_name, generated_file_path)), 'ё', 'е'), word)
    FOR word IN words])
