WITH latest AS $latest_versions,
compared AS (
    SELECT character_id, unnest(['name', 'faction_id', 'world_id']) AS field,
        unnest([c.name, c.faction_id::VARCHAR, c.world_id::VARCHAR]) AS stored_value,
        unnest([l.name, l.faction_id::VARCHAR, l.world_id::VARCHAR]) AS latest_value
    FROM character_names AS c
    JOIN latest AS l ON character_id = id
    UNION ALL
    SELECT character_id, 'outfit_id', m.outfit_id::VARCHAR, l.outfit_id::VARCHAR
    FROM character_outfit AS m
    JOIN latest AS l USING (character_id)
)
SELECT * FROM compared WHERE stored_value IS DISTINCT FROM latest_value
