SELECT series, below + 1 AS gap_start, serial - 1 AS gap_end, serial - below - 1 AS missing_count
FROM (
    SELECT *, lag(serial, 1, 0) OVER (PARTITION BY series ORDER BY serial) AS below
    FROM (
        SELECT DISTINCT regexp_replace(document_number, '-[0-9]+$', '') AS series,
            regexp_extract(document_number, '[0-9]+$')::BIGINT AS serial
        FROM contract_documents
        WHERE document_type_code IN ('CONTRACT', 'ADDITIONAL_AGREEMENT')
            AND document_number SIMILAR TO '(?s).*-[1-9][0-9]{0,8}'
    )
)
WHERE serial > below + 1
