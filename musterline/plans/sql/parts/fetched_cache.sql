-- The three cached tables, stacked, as the profiles in `fetched` alone would fill them by `turn`.
(
    SELECT 'character_names' AS table_name, character_id AS id, name, faction_id, world_id
    FROM fetched
    QUALIFY row_number() OVER (PARTITION BY character_id ORDER BY turn) = 1
)
UNION ALL BY NAME
(
    SELECT 'outfit_names' AS table_name, outfit_id AS id, outfit_alias AS alias,
        outfit_name AS name, faction_id, world_id
    FROM fetched
    QUALIFY row_number() OVER (PARTITION BY outfit_id ORDER BY turn) = 1
)
UNION ALL BY NAME
(
    SELECT 'character_outfit' AS table_name, character_id AS id, outfit_id, fetched_at AS updated
    FROM fetched
    QUALIFY row_number() OVER (PARTITION BY character_id ORDER BY turn DESC) = 1
)
