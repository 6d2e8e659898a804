-- uses: own_signatories, all_templates
WITH pointers(table_name, column_name, row_id, missing_id, target) AS (
    SELECT 'load_batches', 'uploaded_by', load_batch_id, uploaded_by, 'user' FROM load_batches
    UNION ALL SELECT 'requisites_raw', unnest(['load_batch_id', 'processed_counterparty_id']), raw_id,
        unnest([load_batch_id, processed_counterparty_id]), unnest(['batch', 'firm'])
    FROM requisites_raw
    UNION ALL SELECT 'counterparty_signatories', 'counterparty_id', signatory_id, counterparty_id, 'firm'
    FROM counterparty_signatories
    UNION ALL SELECT 'contract_links', unnest(['legal_entity_id', 'counterparty_id']), contract_id,
        unnest([legal_entity_id, counterparty_id]), unnest(['entity', 'firm'])
    FROM contract_links
    UNION ALL SELECT 'contract_documents',
        unnest(['contract_id', 'parent_document_id', 'counterparty_signatory_id', 'legal_entity_signatory_id']),
        document_id,
        unnest([contract_id, parent_document_id, counterparty_signatory_id, legal_entity_signatory_id]),
        unnest(['link', 'document', 'signatory', 'own signatory'])
    FROM contract_documents
    UNION ALL SELECT 'document_status_history', unnest(['document_id', 'changed_by']), status_history_id,
        unnest([document_id, changed_by]), unnest(['document', 'user'])
    FROM document_status_history
    UNION ALL SELECT 'document_generation_log', unnest(['document_id', 'template_id', 'generated_by']), generation_id,
        unnest([document_id, template_id, generated_by]), unnest(['document', 'template', 'user'])
    FROM document_generation_log
), targets(target, missing_id) AS (
    SELECT 'user', user_id FROM app_users
    UNION ALL SELECT 'batch', load_batch_id FROM load_batches
    UNION ALL SELECT 'firm', counterparty_id FROM counterparties
    UNION ALL SELECT 'entity', legal_entity_id FROM legal_entities
    UNION ALL SELECT 'link', contract_id FROM contract_links
    UNION ALL SELECT 'document', document_id FROM contract_documents
    UNION ALL SELECT 'signatory', signatory_id FROM counterparty_signatories
    UNION ALL SELECT 'own signatory', signatory_id FROM own_signatories
    UNION ALL SELECT 'template', template_id FROM all_templates
)
SELECT table_name, column_name, row_id, missing_id
FROM pointers ANTI JOIN targets USING (target, missing_id)
WHERE missing_id IS NOT NULL
