-- uses: table_row_counts, mart_contract_status, mart_generation_queue, mart_counterparty_completeness
SELECT IF(table_name IN ('load_batches', 'requisites_raw'), 'stg', 'core') AS layer, table_name AS object_name,
    'TABLE' AS object_kind, row_count
FROM table_row_counts
UNION ALL SELECT 'core', 'individual_entrepreneur_details', 'TABLE', count(passport_data) FROM counterparties
UNION ALL SELECT 'mart', 'contract_status', 'VIEW', count(*) FROM mart_contract_status
UNION ALL SELECT 'mart', 'document_generation_queue', 'VIEW', count(*) FROM mart_generation_queue
UNION ALL SELECT 'mart', 'counterparty_completeness', 'VIEW', count(*) FROM mart_counterparty_completeness
