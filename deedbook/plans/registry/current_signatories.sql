-- uses: own_signatories
SELECT side, party_id, signatory_id, position_nom, position_gen, full_name_nom, full_name_gen, initials_lastname,
    legal_basis_gen
FROM (
    SELECT 'OWN' AS side, legal_entity_id AS party_id, * FROM own_signatories
    UNION ALL BY NAME
    SELECT 'COUNTERPARTY' AS side, counterparty_id AS party_id, * FROM counterparty_signatories
)
WHERE is_active
QUALIFY row_number() OVER (PARTITION BY side, party_id ORDER BY signatory_id DESC NULLS LAST, list_position) = 1
