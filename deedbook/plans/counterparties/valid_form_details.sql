-- uses: classify_staged_rows
SELECT raw_id, inn, created_at, processing_status, legal_form,
    [nullif(trim(value, ' '), '')
        FOR value IN [full_name, short_name, kpp, legal_address, mailing_address, phone_number, email_address]
    ] AS details
FROM requisites_raw
WHERE raw_id IN (SELECT raw_id FROM classify_staged_rows WHERE processing_status <> 'INVALID')
