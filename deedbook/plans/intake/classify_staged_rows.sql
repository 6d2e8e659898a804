-- uses: all_findings
SELECT raw_id, load_batch_id,
    CASE WHEN error_count > 0 THEN 'INVALID' WHEN warning_count > 0 THEN 'VALID_WITH_WARNINGS' ELSE 'VALID' END
        AS processing_status,
    error_count, warning_count, error_codes
FROM (
    SELECT raw_id, raw.load_batch_id,
        count(*) FILTER (severity = 'ERROR') AS error_count,
        count(*) FILTER (severity = 'WARNING') AS warning_count,
        coalesce(string_agg(DISTINCT error_code, ',' ORDER BY error_code), '') AS error_codes
    FROM requisites_raw AS raw LEFT JOIN all_findings USING (raw_id)
    GROUP BY ALL
)
