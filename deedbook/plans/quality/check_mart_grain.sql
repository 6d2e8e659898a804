-- uses: mart_contract_status, mart_generation_queue, mart_counterparty_completeness
SELECT mart, row_count, distinct_grain_count, row_count = distinct_grain_count AS grain_holds, source_rows,
    source_rows - distinct_grain_count AS left_out
FROM (
    SELECT 'mart_contract_status', count(*), count(DISTINCT document_id), (SELECT count(*) FROM contract_documents)
    FROM mart_contract_status
    UNION ALL
    SELECT 'mart_generation_queue', count(*), count(DISTINCT document_id), (SELECT count(*) FROM contract_documents)
    FROM mart_generation_queue
    UNION ALL
    SELECT 'mart_counterparty_completeness', count(*), count(DISTINCT counterparty_id),
        (SELECT count(*) FROM counterparties)
    FROM mart_counterparty_completeness
) AS measured(mart, row_count, distinct_grain_count, source_rows)
