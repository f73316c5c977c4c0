SELECT character_id, min(seq) AS first_seq, arg_min(ingest_ts, seq) AS first_ts, count(*) AS events,
    CASE
        WHEN character_id IN (SELECT character_id FROM $fresh_memberships) THEN 'fresh'
        WHEN character_id IN (SELECT character_id FROM character_outfit) THEN 'stale'
        ELSE 'unknown'
    END AS status
FROM $events
GROUP BY character_id
