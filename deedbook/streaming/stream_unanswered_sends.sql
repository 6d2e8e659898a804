SELECT status_history_id, document_id, delivery_channel_code, status_date AS sent_at,
    status_date + INTERVAL 168 HOURS AS deadline
FROM document_status_history AS sent
WHERE status_code = 'SENT' AND deadline < TIMESTAMP '2026-01-01' AND NOT EXISTS (
    FROM document_status_history AS answer
    WHERE answer.document_id = sent.document_id
        AND answer.status_code IN ('DELIVERED', 'SIGNED', 'REJECTED', 'NEEDS_CORRECTION', 'ARCHIVED')
        AND answer.status_date BETWEEN sent.status_date AND sent.status_date + INTERVAL 168 HOURS
        AND (answer.status_date > sent.status_date OR answer.status_history_id > sent.status_history_id)
)
