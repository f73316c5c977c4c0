SELECT DISTINCT *
FROM (
    SELECT call_id, called_at, CAST(generate_subscripts(character_ids, 1) - 1 AS INTEGER) AS place,
        unnest(character_ids) AS character_id
    FROM lookup_calls
    WHERE error_text IS NULL
)
WHERE character_id IS NOT NULL
