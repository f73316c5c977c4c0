SELECT character_id FROM online_players UNION SELECT character_id FROM $presence WHERE online
