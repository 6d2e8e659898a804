-- uses: classify_staged_rows
SELECT load_batch_id, IF(bool_or(processing_status = 'INVALID'), 'INVALID', 'VALIDATED') AS load_status,
    count(*) AS total_rows,
    count(*) FILTER (processing_status = 'VALID') AS valid_rows,
    count(*) FILTER (processing_status = 'VALID_WITH_WARNINGS') AS warning_rows,
    count(*) FILTER (processing_status = 'INVALID') AS invalid_rows
FROM classify_staged_rows
GROUP BY load_batch_id
