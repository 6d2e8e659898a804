SELECT document_id, document_type_code, delivery_channel_code, status_date AS sent_at,
    (
        SELECT min(signed.status_date) FROM document_status_history AS signed
        WHERE signed.document_id = sent.document_id AND signed.status_code = 'SIGNED'
            AND (signed.status_date, signed.status_history_id) > (sent.status_date, sent.status_history_id)
    ) AS signed_at
FROM (
    FROM document_status_history WHERE status_code = 'SENT'
    QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY status_date, status_history_id) = 1
) AS sent
JOIN contract_documents USING (document_id)
