-- uses: mart_generation_queue
SELECT document_id, document_number, queue_reason, last_generated_at, last_generation_error,
    (
        SELECT count(*) FROM document_generation_log
        WHERE document_id = queue.document_id AND generation_status_code = 'ERROR'
    ) AS error_count
FROM mart_generation_queue AS queue
