SELECT date_trunc('hour', generated_at) AS window_start, count(*) AS attempt_count,
    count(*) FILTER (generation_status_code = 'ERROR') AS error_count, error_count / attempt_count AS error_rate,
    error_count >= 3 AND 2 * error_count >= attempt_count AS is_alert
FROM document_generation_log
GROUP BY 1
