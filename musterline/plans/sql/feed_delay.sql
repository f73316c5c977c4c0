WITH days AS (
    SELECT ingest_ts::DATE AS day, world_id, count(*) AS events,
        count(*) FILTER (delay IS NULL) AS unusable, count(*) FILTER (delay < 0) AS early,
        count(*) FILTER (delay > 60) AS late,
        list(delay ORDER BY delay) FILTER (delay IS NOT NULL) AS delays
    FROM (SELECT *, $arrival_seconds - $sent_seconds AS delay FROM $events)
    GROUP BY ALL
)
SELECT * EXCLUDE (delays), delays[(len(delays) + 1) // 2] AS p50_delay,
    delays[(99 * len(delays) + 99) // 100] AS p99_delay, delays[-1] AS max_delay
FROM days
