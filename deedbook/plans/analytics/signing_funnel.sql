SELECT legal_entity_id, document_type_code, date_trunc('month', document_date)::DATE AS month,
    count(*) AS document_count,
    count(*) FILTER (list_contains(statuses, 'SENT')) AS sent_count,
    count(*) FILTER (list_contains(statuses, 'DELIVERED')) AS delivered_count,
    count(*) FILTER (list_contains(statuses, 'SIGNED')) AS signed_count,
    count(*) FILTER (list_has_any(statuses, ['NEEDS_CORRECTION', 'REJECTED'])) AS reworked_count,
    count(*) FILTER (list_contains(statuses, 'SIGNED')
        AND NOT list_has_any(statuses[:list_position(statuses, 'SIGNED')], ['NEEDS_CORRECTION', 'REJECTED']))
        AS first_pass_count,
    signed_count / document_count AS signed_share
FROM contract_documents
JOIN contract_links USING (contract_id)
LEFT JOIN (
    SELECT document_id, list(status_code ORDER BY status_date, status_history_id) AS statuses
    FROM document_status_history GROUP BY document_id
) USING (document_id)
GROUP BY 1, 2, 3
