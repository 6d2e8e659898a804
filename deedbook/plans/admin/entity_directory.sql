SELECT legal_entity_id, short_name, full_name, row_number() OVER (ORDER BY short_name, legal_entity_id) AS sort_position
FROM legal_entities
