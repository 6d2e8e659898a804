-- uses: mart_contract_status, mart_generation_queue
SELECT legal_entity_id, current_status_code,
    CASE WHEN age <= 7 THEN '0-7' WHEN age <= 30 THEN '8-30' WHEN age <= 90 THEN '31-90' ELSE '91+' END AS age_band,
    count(*) AS document_count, count(DISTINCT counterparty_id) AS counterparty_count,
    count(*) FILTER (document_id IN (SELECT document_id FROM mart_generation_queue)) AS queued_count,
    first(document_id ORDER BY last_status_date, document_id) AS oldest_document_id
FROM (SELECT *, DATE '2026-01-01' - last_status_date::DATE AS age FROM mart_contract_status)
WHERE is_actual AND NOT is_archived AND requires_action
GROUP BY 1, 2, 3
