WITH lookups AS $found_from_empty,
outfits AS (
    SELECT * FROM lookups
    WHERE outfit_id <> 0
    QUALIFY row_number() OVER (PARTITION BY outfit_id ORDER BY seq) = 1
)
SELECT sample_ts, o.outfit_alias AS alias, o.outfit_name AS name, coalesce(f.tag, '') AS faction,
    coalesce(w.name, '') AS server, count(*) AS online
FROM $online_at_scrapes AS p
ASOF JOIN lookups AS l ON p.character_id = l.character_id AND p.sample_ts >= l.ingest_ts
JOIN outfits AS o ON o.outfit_id = l.outfit_id AND o.ingest_ts <= sample_ts
JOIN faction_names AS f ON f.id = o.faction_id
JOIN world_names AS w ON w.id = o.world_id
GROUP BY ALL
