-- uses: document_parties
WITH parts AS (
    SELECT document_id, document_number, coalesce(prefix, 'Документ') AS prefix,
        coalesce(folder, 'Документы') AS folder,
        [coalesce(nullif(trim(regexp_replace(regexp_replace(part, '[<>:"/\\|?*]', '_', 'g'),
            '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g'), ' .'), ''), 'Без названия')
            FOR part IN [legal_entity_short_name, coalesce(nullif(counterparty_short_name, ''), counterparty_full_name)]
        ] AS safe
    FROM document_parties
    LEFT JOIN (VALUES
        ('CONTRACT', 'Договор', 'Договоры'),
        ('NEW_EDITION', 'Новая редакция', 'Договоры'),
        ('ADDITIONAL_AGREEMENT', 'Доп. соглашение', 'Доп. соглашения'),
        ('PROTOCOL_OF_DISAGREEMENT', 'Протокол разногласий', 'Протоколы разногласий'),
        ('PERSONAL_ADDITIONAL_AGREEMENT', 'Персональное ДС', 'Персональные ДС')
    ) AS filing(document_type_code, prefix, folder) USING (document_type_code)
)
SELECT document_id,
    regexp_replace(regexp_replace(prefix || ' ' || document_number || ' (' || safe[2] || ')',
        '[<>:"/\\|?*]', '_', 'g'), '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g') || '.docx' AS generated_file_name,
    concat_ws('/', 'generated_documents', safe[1], folder, generated_file_name) AS generated_file_path
FROM parts
