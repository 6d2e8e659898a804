-- uses: last_events
SELECT document_id, status_history_id, status_code AS current_status_code, delivery_channel_code,
    status_date AS last_status_date, status_code IN ('GENERATED', 'NEEDS_CORRECTION') AS requires_action, event_count
FROM last_events
JOIN (SELECT document_id, count(*) AS event_count FROM document_status_history GROUP BY document_id) USING (document_id)
