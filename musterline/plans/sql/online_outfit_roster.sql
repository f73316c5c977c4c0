SELECT character_id, outfit_id, updated, alias, name, faction, server
FROM character_outfit
SEMI JOIN online_players USING (character_id)
JOIN $outfit_labels USING (outfit_id)
