-- uses: all_templates
SELECT * FROM all_templates
WHERE is_active
QUALIFY row_number() OVER (
    PARTITION BY legal_entity_id, document_type_code ORDER BY template_id DESC NULLS LAST, list_position) = 1
