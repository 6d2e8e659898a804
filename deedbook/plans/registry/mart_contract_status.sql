-- uses: document_parties, latest_status, latest_generation
SELECT * EXCLUDE (status_history_id, generation_id),
    generation_id IS NOT NULL AS is_generated,
    coalesce(current_status_code IN ('GENERATED', 'NEEDS_CORRECTION'), false) AS requires_action,
    TIMESTAMP '2026-01-01' AS mart_updated_at
FROM document_parties
LEFT JOIN latest_status USING (document_id)
LEFT JOIN latest_generation USING (document_id)
