SELECT seq, ingest_ts, character_id, event_name, event_time, world_id
FROM $frames
WHERE outcome = 'event'
