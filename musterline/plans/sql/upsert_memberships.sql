SELECT id AS character_id, outfit_id, updated
FROM $warmed_cache
WHERE table_name = 'character_outfit'
