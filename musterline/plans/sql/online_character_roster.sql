SELECT c.id AS character_id, coalesce(c.name, '') AS name, coalesce(f.tag, '') AS faction,
    coalesce(f.name, '') AS faction_name, coalesce(w.name, '') AS server
FROM character_names AS c
JOIN faction_names AS f ON f.id = c.faction_id
JOIN world_names AS w ON w.id = c.world_id
WHERE c.id IN (SELECT character_id FROM online_players)
