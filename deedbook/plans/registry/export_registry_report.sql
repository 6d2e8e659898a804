-- uses: mart_contract_status
SELECT row_number() OVER (ORDER BY document_id DESC) AS sort_position, document_id, document_type_code,
    document_number, counterparty_short_name, counterparty_full_name, legal_entity_short_name,
    document_date, current_status_code, last_status_date, requires_action, generation_status_code, generated_file_path
FROM mart_contract_status
