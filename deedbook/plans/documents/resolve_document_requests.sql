-- uses: own_signatories
SELECT request_seq, outcome, IF(outcome = 'RESOLVED', COLUMNS('.*_id$'), NULL) AS "\0"
FROM (
    SELECT request_seq, legal_entity_id, counterparty_id, user_id, legal_entity_signatory_id, counterparty_signatory_id,
        CASE
            WHEN legal_entity_id IS NULL THEN 'UNKNOWN_ENTITY'
            WHEN counterparty_id IS NULL THEN 'UNKNOWN_COUNTERPARTY'
            WHEN coalesce(document_type_code, '') NOT IN ('CONTRACT', 'NEW_EDITION', 'ADDITIONAL_AGREEMENT',
                'PROTOCOL_OF_DISAGREEMENT', 'PERSONAL_ADDITIONAL_AGREEMENT') THEN 'UNKNOWN_TYPE'
            WHEN user_id IS NULL THEN 'UNKNOWN_USER'
            WHEN own_signatory_count IS NULL THEN 'NO_ENTITY_SIGNATORY'
            WHEN counterparty_signatory_id IS NULL THEN 'NO_COUNTERPARTY_SIGNATORY'
            WHEN document_type_code = 'CONTRACT' AND parent_document_number NOT SIMILAR TO ' *'
                THEN 'PARENT_NOT_ALLOWED'
            WHEN document_type_code <> 'CONTRACT' AND coalesce(parent_document_number, '') SIMILAR TO ' *'
                THEN 'PARENT_REQUIRED'
            ELSE 'RESOLVED'
        END AS outcome
    FROM (SELECT DISTINCT * FROM document_requests WHERE request_kind = 'CREATE')
    LEFT JOIN (SELECT short_name, min(legal_entity_id) AS legal_entity_id FROM legal_entities GROUP BY ALL)
        ON short_name = legal_entity_short_name
    LEFT JOIN (SELECT inn, min(counterparty_id) AS counterparty_id FROM counterparties GROUP BY ALL)
        ON inn = counterparty_inn
    LEFT JOIN (SELECT username, min(user_id) AS user_id FROM app_users GROUP BY ALL) USING (username)
    LEFT JOIN (
        SELECT legal_entity_id, max(signatory_id) AS legal_entity_signatory_id, count(*) AS own_signatory_count
        FROM own_signatories WHERE is_active GROUP BY ALL
    ) USING (legal_entity_id)
    LEFT JOIN (
        SELECT counterparty_id, max(signatory_id) AS counterparty_signatory_id
        FROM counterparty_signatories WHERE is_active GROUP BY ALL
    ) USING (counterparty_id)
)
