SELECT month, legal_entity_id, status_code, count(*) AS document_count
FROM (
    SELECT month, document_id, last(status_code ORDER BY status_date, status_history_id) AS status_code
    FROM (SELECT DISTINCT date_trunc('month', status_date)::DATE AS month FROM document_status_history)
    JOIN document_status_history ON status_date < month + INTERVAL 1 MONTH
    GROUP BY month, document_id
)
JOIN contract_documents USING (document_id)
JOIN contract_links USING (contract_id)
GROUP BY ALL
