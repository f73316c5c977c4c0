WITH firsts AS (
    SELECT * FROM $resolve_profiles
    QUALIFY row_number() OVER (PARTITION BY character_id ORDER BY seq) = 1
)
SELECT sample_ts, coalesce(f.tag, '') AS faction, coalesce(w.name, '') AS server, count(*) AS online
FROM $online_at_scrapes
JOIN firsts USING (character_id)
JOIN faction_names AS f ON f.id = faction_id
JOIN world_names AS w ON w.id = world_id
WHERE ingest_ts <= sample_ts
GROUP BY ALL
