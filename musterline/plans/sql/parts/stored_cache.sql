-- The three stored tables of the cache, stacked.
SELECT 'character_names' AS table_name, * FROM character_names
UNION ALL BY NAME
SELECT 'outfit_names' AS table_name, * FROM outfit_names
UNION ALL BY NAME
SELECT 'character_outfit' AS table_name, character_id AS id, outfit_id, updated
FROM character_outfit
