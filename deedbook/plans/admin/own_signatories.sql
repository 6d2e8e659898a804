SELECT legal_entity_id, short_name, list_position, signatory.*
FROM (
    SELECT *, unnest(signatories) AS signatory, generate_subscripts(signatories, 1) AS list_position
    FROM legal_entities
)
