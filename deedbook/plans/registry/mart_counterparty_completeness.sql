SELECT * EXCLUDE (le, ie),
    concat_ws(',',
        IF(NOT has_full_name, 'full_name', NULL),
        IF((le OR ie) AND NOT has_valid_inn, 'inn', NULL),
        IF(le AND NOT has_valid_kpp, 'kpp', NULL),
        IF(le AND NOT has_valid_ogrn, 'ogrn', NULL),
        IF(ie AND NOT has_valid_ogrn, 'ogrnip', NULL),
        IF(NOT has_legal_address, 'legal_address', NULL),
        IF(NOT has_mailing_address, 'mailing_address', NULL),
        IF(NOT has_active_signatory, 'active_signatory', NULL),
        IF(NOT has_bank_account, 'bank_account', NULL),
        IF(ie AND NOT has_required_passport_data, 'passport_data', NULL)) AS missing_required_fields,
    has_full_name AND has_valid_inn AND has_valid_kpp AND has_valid_ogrn AND has_legal_address AND has_mailing_address
        AND has_active_signatory AND has_bank_account AND has_required_passport_data AS is_ready_for_contract,
    TIMESTAMP '2026-01-01' AS mart_updated_at
FROM (
    SELECT counterparty_type = 'LEGAL_ENTITY' AS le, counterparty_type = 'INDIVIDUAL_ENTREPRENEUR' AS ie,
        counterparty_id, counterparty_type, legal_form, full_name, short_name, inn, kpp, ogrn,
        legal_address, mailing_address, phone_number, email_address,
        (SELECT count(*) FROM counterparty_signatories AS s WHERE s.counterparty_id = c.counterparty_id AND is_active)
            AS active_signatory_count,
        coalesce(len(bank_accounts), 0) AS bank_account_count,
        IF(ie, c.passport_data, NULL) AS passport_data,
        full_name NOT SIMILAR TO ' *' AS has_full_name,
        le AND inn SIMILAR TO '[0-9]{10}' OR ie AND inn SIMILAR TO '[0-9]{12}' AS has_valid_inn,
        le AND coalesce(kpp, '') SIMILAR TO '[0-9]{9}' OR ie AND kpp IS NULL AS has_valid_kpp,
        le AND coalesce(ogrn, '') SIMILAR TO '[0-9]{13}'
            OR ie AND coalesce(ogrn, '') SIMILAR TO '[0-9]{15}' AS has_valid_ogrn,
        coalesce(legal_address, '') NOT SIMILAR TO ' *' AS has_legal_address,
        coalesce(mailing_address, '') NOT SIMILAR TO ' *' AS has_mailing_address,
        counterparty_id IN (SELECT counterparty_id FROM counterparty_signatories WHERE is_active)
            AS has_active_signatory,
        bank_account_count > 0 AS has_bank_account,
        le OR ie AND coalesce(c.passport_data, '') NOT SIMILAR TO ' *' AS has_required_passport_data,
        coalesce(email_address, '') NOT SIMILAR TO ' *' AS has_email,
        coalesce(phone_number, '') NOT SIMILAR TO ' *' AS has_phone
    FROM counterparties AS c
)
