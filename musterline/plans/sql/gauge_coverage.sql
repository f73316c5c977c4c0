WITH cases AS (
    SELECT 'online_players' AS metric,
        if(c.id IS NULL, 'no_profile', NULL) AS gap, faction_id, world_id
    FROM online_players
    LEFT JOIN character_names AS c ON c.id = character_id
    UNION ALL
    SELECT 'outfit_members_online',
        CASE
            WHEN m.character_id IS NULL THEN 'no_membership'
            WHEN coalesce(m.outfit_id, 0) = 0 THEN 'no_outfit'
            WHEN o.id IS NULL THEN 'unknown_outfit'
        END,
        faction_id, world_id
    FROM online_players
    LEFT JOIN character_outfit AS m USING (character_id)
    LEFT JOIN outfit_names AS o ON o.id = m.outfit_id
)
SELECT metric,
    CASE
        WHEN gap IS NOT NULL THEN gap
        WHEN f.id IS NULL THEN 'unlisted_faction'
        WHEN w.id IS NULL THEN 'unlisted_world'
        ELSE 'counted'
    END AS reason,
    count(*) AS characters
FROM cases
LEFT JOIN faction_names AS f ON f.id = faction_id
LEFT JOIN world_names AS w ON w.id = world_id
GROUP BY ALL
