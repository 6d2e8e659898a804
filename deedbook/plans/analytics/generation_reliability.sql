SELECT template_id, count(*) AS attempt_count, count(*) FILTER (failed) AS error_count,
    error_count / attempt_count AS error_rate,
    count(next_success) FILTER (failed) AS recovered_errors,
    avg((epoch_us(next_success) - epoch_us(generated_at)) / 6e7) FILTER (failed) AS mean_recovery_minutes,
    max(place - last_other) AS longest_error_streak
FROM (
    SELECT *,
        min(generated_at) FILTER (generation_status_code = 'SUCCESS')
            OVER (PARTITION BY template_id, document_id ORDER BY place DESC) AS next_success,
        max(IF(failed, 0, place)) OVER (PARTITION BY template_id, document_id ORDER BY place) AS last_other
    FROM (
        SELECT *, generation_status_code = 'ERROR' AS failed,
            row_number() OVER (PARTITION BY template_id, document_id ORDER BY generated_at, generation_id) AS place
        FROM document_generation_log
    )
)
GROUP BY template_id
