-- uses: own_signatories
SELECT row_number() OVER (ORDER BY legal_entity_id, is_active IS NOT TRUE, signatory_id NULLS LAST, list_position)
        AS sort_position,
    legal_entity_id, short_name AS legal_entity_short_name, signatory_id, position_nom, full_name_nom,
    initials_lastname, legal_basis_gen, is_active
FROM own_signatories
