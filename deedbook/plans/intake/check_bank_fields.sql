SELECT raw_id, field || '_' || slot AS field_name, error_code, load_batch_id, row_number, 'ERROR' AS severity
FROM requisites_raw, LATERAL (VALUES
    (1, '', account_number_1, corr_account_1, bik_1, bank_name_1),
    (2, '_2', account_number_2, corr_account_2, bik_2, bank_name_2),
    (3, '_3', account_number_3, corr_account_3, bik_3, bank_name_3)
) AS bank(slot, tag, account, corr_account, bik, bank_name), LATERAL (VALUES
    ('account_number', 'BANK_ACCOUNT_REQUIRED', slot = 1 AND coalesce(account, '') SIMILAR TO ' *'),
    ('corr_account', 'CORR_ACCOUNT_REQUIRED', slot = 1 AND coalesce(corr_account, '') SIMILAR TO ' *'),
    ('bik', 'BIK_REQUIRED', slot = 1 AND coalesce(bik, '') SIMILAR TO ' *'),
    ('bank_name', 'BANK_NAME_REQUIRED', slot = 1 AND coalesce(bank_name, '') SIMILAR TO ' *'),
    ('account_number', 'INVALID_ACCOUNT_NUMBER' || tag || '_FORMAT', account NOT SIMILAR TO ' *|[0-9]{20}'),
    ('corr_account', 'INVALID_CORR_ACCOUNT' || tag || '_FORMAT', corr_account NOT SIMILAR TO ' *|[0-9]{20}'),
    ('bik', 'INVALID_BIK' || tag || '_FORMAT', bik NOT SIMILAR TO ' *|[0-9]{9}'),
    ('bank_account', 'INCOMPLETE_BANK_ACCOUNT' || tag,
        slot > 1 AND len([v FOR v IN [account, corr_account, bik, bank_name] IF v NOT SIMILAR TO ' *']) BETWEEN 1 AND 3)
) AS rule(field, error_code, fires)
WHERE fires
