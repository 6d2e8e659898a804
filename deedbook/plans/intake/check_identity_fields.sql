SELECT raw_id, field_name, error_code, load_batch_id, row_number, 'ERROR' AS severity
FROM (
    SELECT *, counterparty_type = 'LEGAL_ENTITY' AS le, counterparty_type = 'INDIVIDUAL_ENTREPRENEUR' AS ie
    FROM requisites_raw
), LATERAL (VALUES
    ('counterparty_type', 'REQUIRED_FIELD_MISSING', coalesce(counterparty_type, '') SIMILAR TO ' *'),
    ('full_name', 'REQUIRED_FIELD_MISSING', coalesce(full_name, '') SIMILAR TO ' *'),
    ('inn', 'REQUIRED_FIELD_MISSING', coalesce(inn, '') SIMILAR TO ' *'),
    ('counterparty_type', 'INVALID_COUNTERPARTY_TYPE', counterparty_type NOT SIMILAR TO ' *' AND NOT le AND NOT ie),
    ('kpp', 'INVALID_KPP_FORMAT', kpp NOT SIMILAR TO ' *|[0-9]{9}'),
    ('inn', 'INVALID_INN_FORMAT', le AND inn NOT SIMILAR TO ' *|[0-9]{10}'),
    ('kpp', 'KPP_REQUIRED_FOR_LEGAL_ENTITY', le AND coalesce(kpp, '') SIMILAR TO ' *'),
    ('ogrn', 'OGRN_REQUIRED', le AND coalesce(ogrn, '') SIMILAR TO ' *'),
    ('ogrn', 'INVALID_OGRN_FORMAT', le AND ogrn NOT SIMILAR TO ' *|[0-9]{13}'),
    ('ogrnip', 'OGRNIP_NOT_ALLOWED_FOR_LEGAL_ENTITY', le AND ogrnip NOT SIMILAR TO ' *'),
    ('inn', 'INVALID_INN_FORMAT', ie AND inn NOT SIMILAR TO ' *|[0-9]{12}'),
    ('kpp', 'KPP_NOT_ALLOWED_FOR_IE', ie AND kpp NOT SIMILAR TO ' *'),
    ('ogrnip', 'OGRNIP_REQUIRED', ie AND coalesce(ogrnip, '') SIMILAR TO ' *'),
    ('ogrnip', 'INVALID_OGRNIP_FORMAT', ie AND ogrnip NOT SIMILAR TO ' *|[0-9]{15}'),
    ('ogrn', 'OGRN_NOT_ALLOWED_FOR_IE', ie AND ogrn NOT SIMILAR TO ' *')
) AS rule(field_name, error_code, fires)
WHERE fires
