-- uses: all_accounts, all_templates, own_signatories
SELECT key_name, key_value, count(*) AS row_count
FROM (
    SELECT 'inn', inn FROM counterparties
    UNION ALL SELECT 'document_number', document_number FROM contract_documents
    UNION ALL SELECT 'username', username FROM app_users
    UNION ALL SELECT 'contract_pair', legal_entity_id || '|' || counterparty_id FROM contract_links
    UNION ALL SELECT 'account_order', counterparty_id || '|' || account_order FROM all_accounts
    UNION ALL SELECT 'entity_short_name', short_name FROM legal_entities
    UNION ALL SELECT 'template_path', template_path FROM all_templates
    UNION ALL SELECT 'active_template', legal_entity_id || '|' || document_type_code FROM all_templates WHERE is_active
    UNION ALL SELECT 'active_signatory', legal_entity_id::VARCHAR FROM own_signatories WHERE is_active
) AS keys(key_name, key_value)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
