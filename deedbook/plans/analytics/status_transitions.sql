SELECT from_status, status_code AS to_status, delivery_channel_code, count(*) AS transition_count,
    count(DISTINCT document_id) AS document_count, avg(hours) AS mean_hours, max(hours) AS max_hours,
    from_status IN ('SIGNED', 'ARCHIVED') AND status_code NOT IN ('SIGNED', 'ARCHIVED') AS leaves_final
FROM (
    SELECT *, lag(status_code, 1, 'NO_STATUS') OVER in_order AS from_status,
        (epoch_us(status_date) - epoch_us(lag(status_date) OVER in_order)) / 3.6e9 AS hours
    FROM document_status_history
    WINDOW in_order AS (PARTITION BY document_id ORDER BY status_date, status_history_id)
)
GROUP BY from_status, status_code, delivery_channel_code
