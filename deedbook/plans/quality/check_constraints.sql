-- uses: all_accounts
WITH cells AS (
    SELECT 'counterparties' AS table_name, 'firm' AS part, counterparty_id AS row_id, column_name, value
    FROM (SELECT counterparty_id, COLUMNS(* EXCLUDE (counterparty_id))::VARCHAR FROM counterparties)
        UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (counterparty_id))))
    UNION ALL SELECT 'counterparties', 'account', counterparty_id, column_name, value
    FROM (SELECT counterparty_id, COLUMNS(* EXCLUDE (counterparty_id))::VARCHAR FROM all_accounts)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (counterparty_id))))
    UNION ALL SELECT 'load_batches', 'batch', load_batch_id, column_name, value
    FROM load_batches UNPIVOT (value FOR column_name IN (source_file_name, load_status))
    UNION ALL SELECT 'requisites_raw', 'raw', raw_id, column_name, value
    FROM (SELECT raw_id, COLUMNS(* EXCLUDE (raw_id))::VARCHAR FROM requisites_raw)
        UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (raw_id))))
), allowed(parts, column_names, rule, pattern) AS (VALUES
    ('firm|raw', 'full_name', 'LENGTH', '(?s).{0,500}'),
    ('firm|raw', 'short_name|email_address', 'LENGTH', '(?s).{0,255}'),
    ('firm|raw', 'phone_number|initials_lastname', 'LENGTH', '(?s).{0,100}'),
    ('firm|raw', 'legal_form|counterparty_type', 'LENGTH', '(?s).{0,50}'),
    ('firm', 'inn', 'LENGTH', '(?s).{0,12}'),
    ('firm', 'kpp', 'LENGTH', '(?s).{0,9}'),
    ('firm', 'ogrn', 'LENGTH', '(?s).{0,15}'),
    ('raw', 'inn|kpp|ogrn|ogrnip|(account_number|corr_account|bik)_.', 'LENGTH', '(?s).{0,50}'),
    ('raw|account|batch', 'source_.*|.*_nom|.*_gen|bank_name.*', 'LENGTH', '(?s).{0,255}'),
    ('firm', 'inn', 'CHECK', '[0-9]{10}|[0-9]{12}'),
    ('firm|account', 'kpp|bik', 'CHECK', '[0-9]{9}'),
    ('firm', 'ogrn', 'CHECK', '[0-9]{13}|[0-9]{15}'),
    ('account', 'account_number|corr_account', 'CHECK', '[0-9]{20}'),
    ('account|raw', 'account_order|row_number', 'CHECK', '[1-9][0-9]*'),
    ('firm|raw', 'counterparty_type', 'CHECK', 'LEGAL_ENTITY|INDIVIDUAL_ENTREPRENEUR'),
    ('raw', 'processing_status', 'CHECK', 'RAW|VALID|VALID_WITH_WARNINGS|INVALID|IMPORTED'),
    ('batch', 'load_status', 'CHECK', 'UPLOADED|VALIDATED|INVALID|IMPORTED|FAILED')
)
SELECT table_name, row_id, column_name, rule
FROM cells
JOIN (
    FROM (SELECT DISTINCT part, column_name FROM cells)
    JOIN allowed ON part SIMILAR TO parts AND column_name SIMILAR TO column_names
) USING (part, column_name)
WHERE value NOT SIMILAR TO pattern
UNION
SELECT table_name, row_id, column_name, 'NOT_NULL' FROM cells WHERE value IS NULL
