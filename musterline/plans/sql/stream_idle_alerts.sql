SELECT seq AS login_seq, character_id, world_id, ingest_ts + INTERVAL 12 HOURS AS alert_ts
FROM $changes
QUALIFY is_login AND alert_ts < coalesce(
    lead(ingest_ts) OVER (PARTITION BY character_id ORDER BY ingest_ts, seq),
    (SELECT max(ingest_ts) FROM player_events)
)
