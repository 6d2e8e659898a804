SELECT raw_id, field_name, error_code, load_batch_id, row_number, severity
FROM (
    SELECT *, counterparty_type = 'LEGAL_ENTITY' AS le, counterparty_type = 'INDIVIDUAL_ENTREPRENEUR' AS ie
    FROM requisites_raw
), LATERAL (VALUES
    ('position_nom', 'SIGNATORY_FIELD_MISSING', 'ERROR', coalesce(position_nom, '') SIMILAR TO ' *'),
    ('full_name_nom', 'SIGNATORY_FIELD_MISSING', 'ERROR', coalesce(full_name_nom, '') SIMILAR TO ' *'),
    ('initials_lastname', 'SIGNATORY_FIELD_MISSING', 'ERROR', coalesce(initials_lastname, '') SIMILAR TO ' *'),
    ('legal_basis_gen', 'SIGNATORY_FIELD_MISSING', 'ERROR', coalesce(legal_basis_gen, '') SIMILAR TO ' *'),
    ('passport_data', 'PASSPORT_REQUIRED_FOR_IE', 'ERROR', ie AND coalesce(passport_data, '') SIMILAR TO ' *'),
    ('full_name_gen', 'SIGNATORY_GENITIVE_MISSING', 'WARNING', le AND coalesce(full_name_gen, '') SIMILAR TO ' *'),
    ('passport_data', 'PASSPORT_NOT_EXPECTED_FOR_LEGAL_ENTITY', 'WARNING', le AND passport_data NOT SIMILAR TO ' *'),
    ('email_address', 'EMAIL_MISSING', 'WARNING', coalesce(email_address, '') SIMILAR TO ' *'),
    ('email_address', 'INVALID_EMAIL_FORMAT', 'WARNING',
        email_address NOT SIMILAR TO ' *|[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}'),
    ('phone_number', 'PHONE_FORMAT_WARNING', 'WARNING', phone_number NOT SIMILAR TO ' *|[+]?[0-9()[:space:]-]{7,30}')
) AS rule(field_name, error_code, severity, fires)
WHERE fires
