SELECT * FROM player_events WHERE character_id <> 0
