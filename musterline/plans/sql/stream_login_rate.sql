WITH windows AS (
    SELECT world_id, is_login, to_timestamp((sent // 900 - unnest(range(4))) * 900) AS window_start
    FROM (SELECT *, $sent_seconds AS sent FROM $changes)
    WHERE abs(sent * 1000000 - epoch_us(ingest_ts)) <= 7200000000
)
SELECT window_start, world_id, count(*) FILTER (is_login) AS logins,
    count(*) FILTER (NOT is_login) AS logouts
FROM windows
GROUP BY ALL
