SELECT character_id FROM online_players EXCEPT SELECT character_id FROM $presence WHERE NOT online
