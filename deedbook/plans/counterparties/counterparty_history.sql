-- uses: valid_form_details
SELECT inn, row_number() OVER firm AS version,
    details[1] AS full_name, details[2] AS short_name, details[3] AS kpp, details[4] AS legal_address,
    details[5] AS mailing_address, details[6] AS phone_number, details[7] AS email_address,
    created_at AS valid_from, lead(created_at) OVER firm AS valid_to, raw_id AS source_raw_id,
    lead(place, 1, forms + 1) OVER firm - place AS form_count
FROM (
    SELECT *, row_number() OVER in_order AS place, count(*) OVER (PARTITION BY inn) AS forms
    FROM valid_form_details
    WINDOW in_order AS (PARTITION BY inn ORDER BY created_at, raw_id)
    QUALIFY details IS DISTINCT FROM lag(details) OVER in_order
)
WINDOW firm AS (PARTITION BY inn ORDER BY place)
