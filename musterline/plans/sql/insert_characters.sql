SELECT id, name, faction_id, world_id FROM $warmed_cache WHERE table_name = 'character_names'
