-- All columns but the wording of the message.
-- uses: all_findings
SELECT finding.*,
    row_number() OVER (PARTITION BY load_batch_id ORDER BY severity, field_name, raw_id, error_code) AS sort_position,
    count(*) FILTER (severity = 'ERROR') OVER (PARTITION BY load_batch_id) AS batch_errors,
    count(*) FILTER (severity = 'WARNING') OVER (PARTITION BY load_batch_id) AS batch_warnings
FROM all_findings AS finding JOIN load_batches USING (load_batch_id)
WHERE load_status <> 'IMPORTED'
