SELECT seq, ingest_ts, character_id, event_name, event_time, world_id
FROM $events
QUALIFY $sent_seconds IS NULL
    OR seq = min(seq) OVER (PARTITION BY character_id, event_name, event_time, world_id)
