WITH cache AS $stored_cache,
    present AS (SELECT character_id FROM $merge_presence_changes WHERE change <> 'removed')
SELECT faction, server, online FROM $gauges WHERE metric = 'online_players'
