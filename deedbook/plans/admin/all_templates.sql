SELECT legal_entity_id, short_name, list_position, template.*
FROM (SELECT *, unnest(templates) AS template, generate_subscripts(templates, 1) AS list_position FROM legal_entities)
