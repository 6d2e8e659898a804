SELECT document_id, row_number() OVER runs AS interval_number, status_code, status_date AS valid_from,
    lead(status_date) OVER runs AS valid_to, lead(place) OVER runs IS NULL AS is_current,
    lead(place, 1, events + 1) OVER runs - place AS event_count
FROM (
    SELECT *, row_number() OVER in_order AS place, count(*) OVER (PARTITION BY document_id) AS events
    FROM document_status_history
    WINDOW in_order AS (PARTITION BY document_id ORDER BY status_date, status_history_id)
    QUALIFY status_code IS DISTINCT FROM lag(status_code) OVER in_order
)
WINDOW runs AS (PARTITION BY document_id ORDER BY place)
