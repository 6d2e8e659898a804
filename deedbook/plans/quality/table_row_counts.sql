-- uses: all_accounts, own_signatories, all_templates
SELECT 'load_batches' AS table_name, count(*) AS row_count FROM load_batches
UNION ALL SELECT 'requisites_raw', count(*) FROM requisites_raw
UNION ALL SELECT 'counterparties', count(*) FROM counterparties
UNION ALL SELECT 'counterparty_signatories', count(*) FROM counterparty_signatories
UNION ALL SELECT 'contract_links', count(*) FROM contract_links
UNION ALL SELECT 'contract_documents', count(*) FROM contract_documents
UNION ALL SELECT 'document_status_history', count(*) FROM document_status_history
UNION ALL SELECT 'document_generation_log', count(*) FROM document_generation_log
UNION ALL SELECT 'legal_entities', count(*) FROM legal_entities
UNION ALL SELECT 'app_users', count(*) FROM app_users
UNION ALL SELECT 'bank_accounts', count(*) FROM all_accounts
UNION ALL SELECT 'legal_entity_signatories', count(*) FROM own_signatories
UNION ALL SELECT 'document_templates', count(*) FROM all_templates
