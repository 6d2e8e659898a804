-- uses: classify_staged_rows
SELECT load_batch_id,
    IF(sum(error_count) > 0, 'INVALID', 'VALIDATED') AS load_status,
    count(raw_id) AS total_rows,
    count(*) FILTER (processing_status = 'VALID') AS valid_rows,
    count(*) FILTER (processing_status = 'VALID_WITH_WARNINGS') AS warning_rows,
    count(*) FILTER (processing_status = 'INVALID') AS invalid_rows,
    coalesce(sum(error_count), 0)::BIGINT AS error_count,
    coalesce(sum(warning_count), 0)::BIGINT AS warning_count
FROM load_batches AS batch LEFT JOIN classify_staged_rows USING (load_batch_id)
WHERE batch.load_status <> 'IMPORTED'
GROUP BY load_batch_id
