SELECT * FROM character_outfit WHERE outfit_id <> 0
