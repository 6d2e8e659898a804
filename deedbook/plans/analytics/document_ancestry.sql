WITH RECURSIVE family AS (
    SELECT document_id, IF(parent_document_id IS NULL, 'ROOTED', 'BROKEN') AS state, document_id AS root_document_id,
        document_number AS root_document_number, 0::BIGINT AS depth
    FROM contract_documents
    WHERE parent_document_id IS NULL OR parent_document_id NOT IN (SELECT document_id FROM contract_documents)
    UNION ALL
    SELECT child.document_id, state, root_document_id, root_document_number, depth + 1
    FROM family JOIN contract_documents AS child ON child.parent_document_id = family.document_id
)
SELECT document_id, coalesce(state, 'CYCLE') AS chain_state, root_document_id, root_document_number, depth,
    nullif(count(state) OVER (PARTITION BY root_document_id), 0) AS family_size
FROM contract_documents LEFT JOIN family USING (document_id)
