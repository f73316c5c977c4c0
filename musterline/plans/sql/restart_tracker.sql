SELECT character_id, coalesce(online, false) AS online, outfit_id, updated
FROM (SELECT DISTINCT character_id FROM $events)
LEFT JOIN $presence_reset USING (character_id)
LEFT JOIN $refresh_profile_cache ON table_name = 'character_outfit' AND id = character_id
