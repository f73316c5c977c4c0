SELECT response_id, pos, valid_from, numbers[6] AS character_id,
    if(has_world, texts[9], '') AS name, numbers[7] AS faction_id,
    if(has_world, numbers[8], 0) AS world_id, if(has_leader, numbers[3], 0) AS outfit_id,
    texts[10] AS outfit_alias, texts[11] AS outfit_name
FROM $sound_records
