-- uses: check_identity_fields, check_signatory_contact_fields, check_bank_fields, check_inn_conflicts
FROM check_identity_fields
UNION ALL FROM check_signatory_contact_fields
UNION ALL FROM check_bank_fields
UNION ALL FROM check_inn_conflicts
