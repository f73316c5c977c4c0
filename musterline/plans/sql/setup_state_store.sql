SELECT table_name, id, name, alias, tag, faction_id, world_id, outfit_id, updated
FROM (
    SELECT * FROM $stored_cache
    UNION ALL BY NAME SELECT 'online_players' AS table_name, character_id AS id FROM online_players
    UNION ALL BY NAME SELECT 'faction_names' AS table_name, * FROM faction_names
    UNION ALL BY NAME SELECT 'world_names' AS table_name, * FROM world_names
)
