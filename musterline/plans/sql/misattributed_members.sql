SELECT sample_ts,
    CASE
        WHEN l.outfit_id IS NULL THEN 'missing'
        WHEN l.outfit_id = v.outfit_id THEN 'right'
        ELSE 'wrong'
    END AS verdict,
    count(*) AS characters
FROM $online_at_scrapes AS p
ASOF LEFT JOIN $found_from_empty AS l
    ON p.character_id = l.character_id AND sample_ts >= l.ingest_ts
ASOF LEFT JOIN $versions AS v ON p.character_id = v.character_id AND sample_ts >= v.valid_from
GROUP BY ALL
