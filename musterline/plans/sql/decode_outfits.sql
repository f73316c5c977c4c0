SELECT response_id, pos, numbers[6] AS character_id, if(has_leader, numbers[3], 0) AS outfit_id,
    texts[10] AS alias, texts[11] AS name, if(has_leader, numbers[4], 0) AS outfit_id_merged,
    if(has_leader, numbers[1], 0) AS leader_character_id,
    if(has_leader, numbers[2], 0) AS member_count, if(has_leader, numbers[5], 0) AS time_created,
    to_timestamp(if(has_leader AND numbers[5] BETWEEN 0 AND 253402300799, numbers[5], NULL))
        AS created_at
FROM $sound_records
