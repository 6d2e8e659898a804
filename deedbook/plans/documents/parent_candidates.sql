-- uses: document_parties
SELECT document_id, legal_entity_short_name, inn AS counterparty_inn,
    row_number() OVER (PARTITION BY legal_entity_short_name, inn ORDER BY document_date DESC, document_id DESC)
        AS sort_position,
    document_number, document_type_code, document_date
FROM document_parties AS doc
WHERE NOT is_archived AND EXISTS (
    FROM document_requests AS request
    WHERE request_kind = 'CREATE' AND request.document_type_code <> 'CONTRACT'
        AND request.legal_entity_short_name = doc.legal_entity_short_name AND request.counterparty_inn = doc.inn
)
