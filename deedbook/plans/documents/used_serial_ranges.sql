WITH used AS (
    SELECT DISTINCT IF(digits = '', document_number, left(document_number, -length(digits))) AS series,
        IF(digits = '', 1, digits::BIGINT) AS serial
    FROM (
        SELECT document_number, regexp_extract(document_number, '(?:^|-)([1-9][0-9]{0,17})$', 1) AS digits
        FROM contract_documents
        WHERE document_number <> '' AND NOT ends_with(document_number, '-'))
)
SELECT series, min(serial) AS first_serial, max(serial) AS last_serial
FROM (SELECT *, serial - row_number() OVER (PARTITION BY series ORDER BY serial) AS run FROM used)
GROUP BY series, run
