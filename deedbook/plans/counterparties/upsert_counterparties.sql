-- uses: valid_form_details
WITH winners AS (
    FROM valid_form_details
    WHERE processing_status <> 'IMPORTED' AND legal_form IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY inn ORDER BY created_at DESC, raw_id DESC) = 1
), known AS (
    SELECT inn, counterparty_id AS stored_id,
        [full_name, short_name, kpp, legal_address, mailing_address, phone_number, email_address] AS stored_details
    FROM counterparties
    QUALIFY row_number() OVER (PARTITION BY inn ORDER BY counterparty_id) = 1
)
SELECT inn,
    coalesce(stored_id, (SELECT coalesce(max(counterparty_id), 0) FROM counterparties)
        + row_number() OVER (PARTITION BY stored_id ORDER BY raw_id)) AS counterparty_id,
    merged[1] AS full_name, merged[2] AS short_name, merged[3] AS kpp, merged[4] AS legal_address,
    merged[5] AS mailing_address, merged[6] AS phone_number, merged[7] AS email_address,
    CASE WHEN stored_id IS NULL THEN 'INSERTED' WHEN merged IS DISTINCT FROM stored_details THEN 'UPDATED'
        ELSE 'KEPT' END AS change,
    raw_id AS source_raw_id
FROM (SELECT *, coalesce(details, stored_details) AS merged FROM known FULL JOIN winners USING (inn))
