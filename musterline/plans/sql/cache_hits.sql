SELECT character_id, seq, ingest_ts
FROM $events
JOIN character_outfit USING (character_id)
WHERE updated > ingest_ts - INTERVAL 48 HOURS
