SELECT legal_entity_id, period, count(*) AS event_count, count(DISTINCT document_id) AS document_count,
    count(DISTINCT counterparty_id) AS counterparty_count
FROM (
    SELECT *, unnest([strftime(status_date, '%Y-%m'), strftime(status_date, '%Y'), 'ALL']) AS period
    FROM document_status_history
)
JOIN contract_documents USING (document_id)
JOIN contract_links USING (contract_id)
GROUP BY ALL
