-- uses: all_findings
WITH staged AS (
    SELECT raw_id, date_trunc('month', created_at)::DATE AS month,
        count(*) OVER (PARTITION BY date_trunc('month', created_at)) AS staged_rows
    FROM requisites_raw
), rates AS (
    SELECT month, field_name, error_code, severity, count(*) AS finding_count, staged_rows,
        count(*) / staged_rows AS finding_rate, count(DISTINCT load_batch_id) AS affected_batches
    FROM all_findings JOIN staged USING (raw_id)
    GROUP BY month, field_name, error_code, severity, staged_rows
)
SELECT now.* EXCLUDE (affected_batches),
    IF(now.month - INTERVAL 1 MONTH IN (SELECT month FROM staged), coalesce(earlier.finding_rate, 0), NULL)
        AS previous_rate,
    now.affected_batches
FROM rates AS now
LEFT JOIN rates AS earlier ON earlier.month = now.month - INTERVAL 1 MONTH
    AND earlier.field_name = now.field_name AND earlier.error_code = now.error_code
