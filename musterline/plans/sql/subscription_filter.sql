WITH feed AS (SELECT DISTINCT seq, character_id, event_name, world_id FROM player_events)
SELECT 'tracker' AS subscription, * FROM feed WHERE event_name IN ('PlayerLogin', 'PlayerLogout')
UNION ALL
SELECT 'two_worlds', * FROM feed WHERE world_id IN (6, 19) AND event_name = 'PlayerLogin'
UNION ALL
SELECT 'one_character', * FROM feed WHERE character_id = 9399999999951729
