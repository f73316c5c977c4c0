-- Both gauges for the characters in `present` and the stacked tables in `cache`.
WITH counted AS (
    SELECT 'outfit_members_online' AS metric, o.alias, o.name, o.faction_id, o.world_id
    FROM present AS p
    JOIN cache AS m ON m.table_name = 'character_outfit' AND m.id = p.character_id
    JOIN cache AS o ON o.table_name = 'outfit_names' AND o.id = m.outfit_id AND o.id <> 0
    UNION ALL
    SELECT 'online_players', '', '', c.faction_id, c.world_id
    FROM present AS p
    JOIN cache AS c ON c.table_name = 'character_names' AND c.id = p.character_id
)
SELECT metric, coalesce(c.alias, '') AS alias, coalesce(c.name, '') AS name,
    coalesce(f.tag, '') AS faction, coalesce(w.name, '') AS server, count(*) AS online
FROM counted AS c
JOIN faction_names AS f ON f.id = c.faction_id
JOIN world_names AS w ON w.id = c.world_id
GROUP BY ALL
