SELECT raw_id, 'inn' AS field_name, 'COUNTERPARTY_ALREADY_EXISTS' AS error_code, load_batch_id, row_number,
    'WARNING' AS severity
FROM requisites_raw
WHERE inn IN (SELECT inn FROM counterparties)
UNION ALL
SELECT raw_id, 'inn', 'DUPLICATE_INN_IN_BATCH', load_batch_id, row_number, 'ERROR'
FROM requisites_raw
WHERE inn NOT SIMILAR TO ' *'
QUALIFY count(*) OVER (PARTITION BY load_batch_id, inn) > 1
