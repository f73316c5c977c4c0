-- The sessions of positive length of those who are in an outfit.
SELECT s.*, outfit_id
FROM $sessions_until_now AS s
JOIN character_outfit USING (character_id)
WHERE outfit_id <> 0 AND start_ts < end_ts
