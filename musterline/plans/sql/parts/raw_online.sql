-- Who the raw feed leaves online.
SELECT character_id
FROM $ingest_frames
WHERE event_name IN ('PlayerLogin', 'PlayerLogout')
GROUP BY character_id
HAVING arg_max(event_name, seq) = 'PlayerLogin'
