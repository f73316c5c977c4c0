SELECT faction, server, online FROM $feed_gauges WHERE metric = 'online_players'
