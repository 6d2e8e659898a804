-- uses: all_templates
SELECT row_number() OVER (ORDER BY short_name, document_type_code NULLS LAST, template_version NULLS LAST,
        template_id NULLS LAST, legal_entity_id, list_position) AS sort_position,
    template_id, short_name AS legal_entity_short_name, document_type_code, template_name, template_path,
    template_version, is_active
FROM all_templates
