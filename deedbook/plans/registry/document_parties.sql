SELECT document_id, document_number, document_date, document_type_code,
    legal_entity_id, own.short_name AS legal_entity_short_name, own.full_name AS legal_entity_full_name,
    counterparty_id, counterparty_type, firm.full_name AS counterparty_full_name,
    firm.short_name AS counterparty_short_name, inn, kpp, ogrn, is_actual, is_archived
FROM contract_documents
JOIN contract_links USING (contract_id)
JOIN legal_entities AS own USING (legal_entity_id)
JOIN counterparties AS firm USING (counterparty_id)
