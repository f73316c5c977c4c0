WITH fetched AS $found_from_empty
SELECT id, alias, name, faction_id, world_id FROM $fetched_cache WHERE table_name = 'outfit_names'
