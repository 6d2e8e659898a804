WITH in_use(dictionary, code) AS (
    SELECT 'document_types', document_type_code FROM contract_documents
    UNION SELECT 'document_statuses', status_code FROM document_status_history
    UNION SELECT 'delivery_channels', delivery_channel_code FROM document_status_history
    UNION SELECT 'generation_statuses', generation_status_code FROM document_generation_log
    UNION SELECT 'user_roles', role_code FROM app_users
), listed AS (
    SELECT dictionary, unnest(codes) AS code, generate_subscripts(codes, 1) AS place
    FROM (VALUES
        ('document_types', ['CONTRACT', 'NEW_EDITION', 'ADDITIONAL_AGREEMENT', 'PROTOCOL_OF_DISAGREEMENT',
            'PERSONAL_ADDITIONAL_AGREEMENT']),
        ('document_statuses', ['GENERATED', 'SENT', 'DELIVERED', 'SIGNED', 'REJECTED', 'NEEDS_CORRECTION', 'ARCHIVED']),
        ('delivery_channels', ['INTERNAL', 'EDO', 'ORIGINAL', 'EMAIL', 'OTHER']),
        ('generation_statuses', ['SUCCESS', 'ERROR', 'SKIPPED']),
        ('user_roles', ['ADMIN', 'OPERATOR', 'MANAGER', 'READONLY', 'SERVICE'])
    ) AS lists(dictionary, codes)
)
SELECT dictionary, code,
    CASE WHEN listed.code IS NULL THEN 'KEPT' WHEN in_use.code IS NULL THEN 'INSERTED' ELSE 'UPDATED' END AS change,
    coalesce(place, 99)::INTEGER AS sort_order,
    IF(dictionary = 'document_statuses', code IN ('SIGNED', 'ARCHIVED'), NULL) AS is_final,
    count(*) OVER (PARTITION BY dictionary) AS dictionary_rows
FROM in_use FULL JOIN listed USING (dictionary, code)
