WITH stored AS (
    SELECT 'character_names' AS table_name, id, name, NULL::VARCHAR AS alias, faction_id, world_id,
        name IS NULL AS unnamed
    FROM character_names
    UNION ALL
    SELECT 'outfit_names', id, name, alias, faction_id, world_id, name IS NULL OR alias IS NULL
    FROM outfit_names
), needed AS (
    SELECT 'character_names' AS table_name, character_id AS id FROM online_players
    UNION SELECT 'character_names', character_id FROM character_outfit
    UNION SELECT 'outfit_names', outfit_id FROM character_outfit
), source AS (
    SELECT *
    FROM (
        SELECT 'character_names' AS table_name, character_id AS id, name, NULL::VARCHAR AS alias,
            faction_id, world_id, valid_from, version_id
        FROM profile_versions
        UNION ALL
        SELECT 'outfit_names', outfit_id, outfit_name, outfit_alias,
            faction_id, world_id, valid_from, version_id
        FROM profile_versions
    )
    WHERE world_id <> 0
    QUALIFY row_number() OVER (
        PARTITION BY table_name, id ORDER BY valid_from DESC, version_id DESC
    ) = 1
)
SELECT table_name, id, if(unnamed IS NULL, 'missing', 'incomplete') AS defect,
    version_id IS NOT NULL AS repaired,
    coalesce(source.name, stored.name) AS name,
    coalesce(source.alias, stored.alias) AS alias,
    coalesce(source.faction_id, stored.faction_id) AS faction_id,
    coalesce(source.world_id, stored.world_id) AS world_id
FROM stored
FULL JOIN needed USING (table_name, id)
LEFT JOIN source USING (table_name, id)
WHERE id <> 0 AND (unnamed OR stored.faction_id IS NULL OR coalesce(stored.world_id, 0) = 0)
