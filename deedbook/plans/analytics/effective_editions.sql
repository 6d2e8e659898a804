-- uses: last_events
WITH RECURSIVE versions AS (
    SELECT document_id AS contract, document_id, 0::BIGINT AS depth
    FROM contract_documents WHERE document_type_code = 'CONTRACT' AND parent_document_id IS NULL
    UNION ALL
    SELECT contract, edition.document_id, depth + 1
    FROM versions JOIN contract_documents AS edition ON edition.parent_document_id = versions.document_id
    WHERE document_type_code = 'NEW_EDITION'
), effective AS (
    SELECT contract, document_id AS effective_document_id, document_number AS effective_document_number,
        depth AS effective_depth
    FROM versions JOIN contract_documents USING (document_id) JOIN last_events USING (document_id)
    WHERE is_actual AND NOT is_archived AND status_code = 'SIGNED'
    QUALIFY row_number() OVER (PARTITION BY contract ORDER BY document_date DESC, document_id DESC) = 1
)
SELECT contract AS document_id, edition_count, effective_document_id, effective_document_number, effective_depth
FROM (SELECT contract, count(*) - 1 AS edition_count FROM versions GROUP BY contract)
LEFT JOIN effective USING (contract)
