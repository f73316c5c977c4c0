-- The sessions, those still open ending with the feed.
SELECT character_id, world_id, start_ts,
    coalesce(end_ts, (SELECT max(ingest_ts) FROM player_events)) AS end_ts
FROM $play_sessions
