WITH pieces AS (
    SELECT *, unnest(range(date_trunc('hour', start_ts), end_ts, INTERVAL 1 HOUR)) AS hour_start
    FROM $sessions_until_now
    WHERE start_ts < end_ts
)
SELECT world_id, hour_start,
    sum(
        epoch_us(least(end_ts, hour_start + INTERVAL 1 HOUR))
            - epoch_us(greatest(start_ts, hour_start))
    ) / 3600e6 AS avg_online,
    count(DISTINCT character_id) AS characters
FROM pieces
GROUP BY ALL
