SELECT raw_id, field_name, counterparty_id,
    nullif(trim(stored_value, ' '), '') AS old_value, nullif(trim(form_value, ' '), '') AS new_value,
    CASE WHEN old_value IS NULL THEN 'ADDED' WHEN new_value IS NULL THEN 'REMOVED' ELSE 'CHANGED' END AS change
FROM requisites_raw AS raw
JOIN (FROM counterparties QUALIFY row_number() OVER (PARTITION BY inn ORDER BY counterparty_id) = 1) AS firm
    USING (inn),
LATERAL (VALUES
    ('full_name', firm.full_name, raw.full_name),
    ('short_name', firm.short_name, raw.short_name),
    ('kpp', firm.kpp, raw.kpp),
    ('legal_address', firm.legal_address, raw.legal_address),
    ('mailing_address', firm.mailing_address, raw.mailing_address),
    ('phone_number', firm.phone_number, raw.phone_number),
    ('email_address', firm.email_address, raw.email_address)
) AS fields(field_name, stored_value, form_value)
WHERE processing_status <> 'IMPORTED' AND old_value IS DISTINCT FROM new_value
