-- The objects in each JSON text, with their position among all its elements.
SELECT *
FROM (
    SELECT json_text, json_kind, generate_subscripts(elements, 1)::INTEGER AS entry_position, unnest(elements) AS entry
    FROM json_texts)
WHERE json_type(entry) = 'OBJECT'
