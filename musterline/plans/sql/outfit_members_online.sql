SELECT alias, name, faction, server, online FROM $feed_gauges WHERE metric = 'outfit_members_online'
