SELECT c.id AS character_id, c.name, c.faction_id, c.world_id, w.name AS server,
    nullif(m.outfit_id, 0) AS outfit_id, o.alias AS outfit_alias, o.name AS outfit_name
FROM character_names AS c
LEFT JOIN world_names AS w ON w.id = c.world_id
LEFT JOIN character_outfit AS m ON m.character_id = c.id
LEFT JOIN outfit_names AS o ON o.id = nullif(m.outfit_id, 0)
