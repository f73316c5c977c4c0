WITH RECURSIVE links AS (
    SELECT one, other
    FROM (
        SELECT character_id, unnest([from_outfit_id, to_outfit_id]) AS one,
            unnest([to_outfit_id, from_outfit_id]) AS other
        FROM $moves
        WHERE 0 NOT IN (from_outfit_id, to_outfit_id)
    )
    GROUP BY one, other
    HAVING count(DISTINCT character_id) >= 2
), reach AS (
    SELECT outfit_id, outfit_id AS reached FROM $versions WHERE outfit_id <> 0
    UNION
    SELECT outfit_id, other FROM reach JOIN links ON one = reached
)
SELECT outfit_id, min(reached) AS family_id, count(*) AS family_size FROM reach GROUP BY outfit_id
