SELECT field_name, count(*) FILTER (value IS NULL) AS null_count,
    count(*) FILTER (value SIMILAR TO ' *') AS blank_count,
    count(*) FILTER (value NOT SIMILAR TO ' *') AS filled_count,
    max(length(value)) FILTER (value NOT SIMILAR TO ' *') AS max_length,
    count(DISTINCT value) FILTER (value NOT SIMILAR TO ' *') AS distinct_count
FROM (
    SELECT * EXCLUDE (raw_id, load_batch_id, row_number, source_sheet_name, counterparty_type, processing_status,
        processed_counterparty_id, created_at)
    FROM requisites_raw
) UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(*)))
GROUP BY field_name
