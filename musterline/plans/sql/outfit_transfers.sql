SELECT from_outfit_id, to_outfit_id, count(*) AS moves, count(DISTINCT character_id) AS characters,
    max(valid_from) AS last_move_ts
FROM $moves
GROUP BY ALL
