SELECT character_id, last_ts AS login_ts, last_seen,
    (epoch_us((SELECT max(ingest_ts) FROM player_events)) - epoch_us(last_seen)) / 1e6
        AS idle_seconds
FROM $presence
JOIN (SELECT character_id, max(ingest_ts) AS last_seen FROM player_events GROUP BY 1)
    USING (character_id)
WHERE online AND last_seen <= (SELECT max(ingest_ts) FROM player_events) - INTERVAL 24 HOURS
