-- uses: mart_contract_status, mart_generation_queue, mart_counterparty_completeness
WITH texts(search_name, id, text) AS (
    SELECT 'search_registry', document_id, concat_ws(' ', document_number, document_type_code,
        legal_entity_short_name, counterparty_short_name, counterparty_full_name, inn, current_status_code,
        delivery_channel_code, generation_status_code, generated_file_name, generated_file_path)
    FROM mart_contract_status
    UNION ALL SELECT 'search_generation_queue', document_id, concat_ws(' ', document_number, document_type_code,
        legal_entity_short_name, counterparty_short_name, template_name, last_generation_status_code, queue_reason,
        last_generation_error)
    FROM mart_generation_queue
    UNION ALL SELECT 'search_documents', document_id, concat_ws(' ', document_number, document_type_code,
        counterparty_short_name, inn, current_status_code, generation_status_code, generated_file_name)
    FROM mart_contract_status
    UNION ALL SELECT 'search_ready_counterparties', counterparty_id,
        concat_ws(' ', counterparty_type, short_name, full_name, inn)
    FROM mart_counterparty_completeness WHERE is_ready_for_contract
), occurrences AS (
    SELECT DISTINCT search_name, id, unnest([folded[n : n + 2] FOR n IN range(1, length(folded) - 1)]) AS trigram
    FROM (SELECT *, replace(lower(text), 'ё', 'е') || '  ' AS folded FROM texts)
)
SELECT search_name, count(DISTINCT trigram) AS trigram_count, count(DISTINCT trigram || (id >> 6)) AS posting_count,
    count(trigram) AS occurrence_count
FROM unnest(['search_registry', 'search_generation_queue', 'search_documents', 'search_ready_counterparties'])
    AS searches(search_name)
LEFT JOIN (FROM occurrences WHERE NOT starts_with(trigram, ' ')) USING (search_name)
GROUP BY search_name
