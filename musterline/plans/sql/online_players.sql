SELECT faction, server, online FROM $scrape_gauges WHERE metric = 'online_players'
