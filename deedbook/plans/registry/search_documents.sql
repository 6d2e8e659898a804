-- uses: mart_contract_status
SELECT search_text, document_id,
    row_number() OVER (PARTITION BY search_text ORDER BY document_id DESC) AS sort_position,
    document_number, document_type_code, legal_entity_short_name, counterparty_short_name, inn, current_status_code,
    generation_status_code, generated_file_name
FROM mart_contract_status, (VALUES
    ('ВЛН-25 contract', ['влн-25', 'contract']), ('-ред success', ['-ред', 'success'])
) AS searches(search_text, words)
WHERE list_bool_and([
    contains(replace(lower(concat_ws(' ', document_number, document_type_code, counterparty_short_name, inn,
        current_status_code, generation_status_code, generated_file_name)), 'ё', 'е'), word)
    FOR word IN words])
