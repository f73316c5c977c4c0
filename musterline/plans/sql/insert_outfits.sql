SELECT id, alias, name, faction_id, world_id FROM $warmed_cache WHERE table_name = 'outfit_names'
