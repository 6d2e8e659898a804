-- uses: mart_generation_queue, templates_in_use
SELECT *, row_number() OVER (
    ORDER BY template_state = 'PRESENT', not_generated_count + retry_count DESC, legal_entity_id, document_type_code
) AS sort_position
FROM (
    SELECT legal_entity_id, document_type_code, queue.template_id,
        CASE WHEN NOT has_active_template THEN 'NO_TEMPLATE' WHEN content IS NULL THEN 'FILE_MISSING'
            ELSE 'PRESENT' END AS template_state,
        count(*) FILTER (queue_reason = 'NOT_GENERATED') AS not_generated_count,
        count(*) FILTER (queue_reason = 'RETRY_REQUIRED') AS retry_count,
        min(document_date) AS oldest_document_date
    FROM mart_generation_queue AS queue LEFT JOIN templates_in_use USING (legal_entity_id, document_type_code)
    GROUP BY ALL
)
