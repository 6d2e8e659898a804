-- uses: check_constraints, find_orphans, all_accounts
WITH RECURSIVE faults(table_name, row_id, precedence) AS (
    SELECT table_name, row_id, 1 FROM check_constraints
    UNION ALL SELECT 'counterparties', counterparty_id, 1 FROM all_accounts
    GROUP BY counterparty_id, account_order HAVING count(*) > 1
    UNION ALL SELECT 'contract_documents', document_id, 2 FROM contract_documents
    WHERE document_type_code NOT IN
        ('CONTRACT', 'NEW_EDITION', 'ADDITIONAL_AGREEMENT', 'PROTOCOL_OF_DISAGREEMENT', 'PERSONAL_ADDITIONAL_AGREEMENT')
    UNION ALL SELECT 'document_status_history', status_history_id, 2 FROM document_status_history
    WHERE status_code NOT IN ('GENERATED', 'SENT', 'DELIVERED', 'SIGNED', 'REJECTED', 'NEEDS_CORRECTION', 'ARCHIVED')
        OR delivery_channel_code NOT IN ('INTERNAL', 'EDO', 'ORIGINAL', 'EMAIL', 'OTHER')
    UNION ALL SELECT 'document_generation_log', generation_id, 2 FROM document_generation_log
    WHERE generation_status_code NOT IN ('SUCCESS', 'ERROR', 'SKIPPED')
    UNION ALL SELECT 'counterparties', counterparty_id, 3 FROM counterparties
    QUALIFY counterparty_id > min(counterparty_id) OVER (PARTITION BY inn)
    UNION ALL SELECT 'contract_links', contract_id, 3 FROM contract_links
    QUALIFY contract_id > min(contract_id) OVER (PARTITION BY legal_entity_id, counterparty_id)
    UNION ALL SELECT 'contract_documents', document_id, 3 FROM contract_documents
    QUALIFY document_id > min(document_id) OVER (PARTITION BY document_number)
    UNION ALL SELECT table_name, row_id, 4 FROM find_orphans
), pointers(table_name, row_id, target_table, target_id) AS MATERIALIZED (
    SELECT 'counterparty_signatories', signatory_id, 'counterparties', counterparty_id FROM counterparty_signatories
    UNION ALL SELECT 'contract_links', contract_id, 'counterparties', counterparty_id FROM contract_links
    UNION ALL SELECT 'contract_documents', document_id,
        unnest(['contract_links', 'contract_documents', 'counterparty_signatories']),
        unnest([contract_id, parent_document_id, counterparty_signatory_id])
    FROM contract_documents
    UNION ALL SELECT 'document_status_history', status_history_id, 'contract_documents', document_id
    FROM document_status_history
    UNION ALL SELECT 'document_generation_log', generation_id, 'contract_documents', document_id
    FROM document_generation_log
), reached(table_name, row_id, precedence, route) AS (
    SELECT table_name, row_id, min(precedence), [table_name || ' ' || row_id]
    FROM faults WHERE table_name NOT IN ('load_batches', 'requisites_raw') GROUP BY table_name, row_id
    UNION ALL
    SELECT next.table_name, next.row_id, 5, list_append(route, next.table_name || ' ' || next.row_id)
    FROM reached JOIN pointers AS next ON target_table = reached.table_name AND target_id = reached.row_id
    WHERE NOT list_contains(route, next.table_name || ' ' || next.row_id)
)
SELECT table_name, row_id,
    ['CONSTRAINT', 'UNKNOWN_CODE', 'DUPLICATE', 'ORPHAN', 'DEPENDENT'][min(precedence)] AS reason,
    min(len(route)) - 1 AS distance
FROM reached
GROUP BY table_name, row_id
