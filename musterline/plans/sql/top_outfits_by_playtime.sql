WITH totals AS (
    SELECT date_trunc('week', start_ts)::DATE AS week_start, s.world_id, outfit_id,
        sum(epoch_us(end_ts) - epoch_us(start_ts)) AS played,
        count(DISTINCT s.character_id) AS members
    FROM $stream_sessions AS s
    ASOF JOIN $versions AS v ON s.character_id = v.character_id AND s.start_ts >= v.valid_from
    GROUP BY ALL
)
SELECT week_start, world_id,
    row_number() OVER (PARTITION BY week_start, world_id ORDER BY played DESC, outfit_id)::INTEGER
        AS place,
    outfit_id, played / 1e6 AS play_seconds, members
FROM totals
WHERE outfit_id <> 0
QUALIFY place <= 10
