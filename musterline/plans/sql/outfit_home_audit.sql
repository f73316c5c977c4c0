WITH votes AS (
    SELECT outfit_id, faction_id AS home_faction_id, world_id AS home_world_id,
        count(*) AS home_voters
    FROM character_outfit
    JOIN character_names ON id = character_id
    WHERE outfit_id <> 0 AND faction_id <> 0 AND world_id <> 0
    GROUP BY ALL
)
SELECT outfit_id, CAST(sum(home_voters) OVER (PARTITION BY outfit_id) AS BIGINT) AS voters,
    home_faction_id, home_world_id, home_voters,
    faction_id IS DISTINCT FROM home_faction_id OR world_id IS DISTINCT FROM home_world_id
        AS misplaced
FROM votes
JOIN outfit_names ON id = outfit_id
QUALIFY row_number() OVER (
    PARTITION BY outfit_id ORDER BY home_voters DESC, home_faction_id, home_world_id
) = 1
