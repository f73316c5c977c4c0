SELECT seq, ingest_ts, character_id, version_id, name, faction_id, world_id, outfit_id,
    outfit_alias, outfit_name
FROM $answers
WHERE version_id IS NOT NULL
