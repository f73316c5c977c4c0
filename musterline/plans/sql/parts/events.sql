-- Each event of a character once, whatever its name.
SELECT DISTINCT * FROM player_events WHERE character_id <> 0
