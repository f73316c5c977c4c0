-- The stored outfits that the gauge can show, with their labels.
SELECT o.id AS outfit_id, coalesce(o.alias, '') AS alias, coalesce(o.name, '') AS name,
    coalesce(f.tag, '') AS faction, coalesce(w.name, '') AS server
FROM outfit_names AS o
JOIN faction_names AS f ON f.id = o.faction_id
JOIN world_names AS w ON w.id = o.world_id
WHERE o.id <> 0
