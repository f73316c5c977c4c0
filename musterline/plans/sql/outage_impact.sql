WITH losses AS (
    SELECT logged_at, (
        SELECT min(logged_at) FROM service_log
        WHERE kind = 'connect' AND logged_at >= loss.logged_at
    ) AS back_at
    FROM service_log AS loss
    WHERE kind IN ('disconnect', 'stop')
), outages AS (
    SELECT min(logged_at) AS lost_at, back_at FROM losses GROUP BY back_at
), stints AS (
    SELECT ingest_ts, lead(ingest_ts, 1, 'infinity') OVER in_order AS until,
        lead(is_login, 1, true) OVER in_order AS no_logout
    FROM $changes
    WINDOW in_order AS (PARTITION BY character_id ORDER BY ingest_ts, seq)
    QUALIFY is_login
)
SELECT lost_at, back_at, (epoch_us(back_at) - epoch_us(lost_at)) / 1e6 AS seconds,
    count(ingest_ts) AS playing, count(*) FILTER (no_logout) AS stranded
FROM outages
LEFT JOIN stints ON ingest_ts <= lost_at AND lost_at < least(until, ingest_ts + INTERVAL 3 HOURS)
GROUP BY lost_at, back_at
