WITH sessions AS $member_sessions,
stretches AS (
    SELECT outfit_id, ts,
        epoch_us(lead(ts) OVER (PARTITION BY outfit_id ORDER BY ts)) - epoch_us(ts) AS elapsed
    FROM (SELECT DISTINCT outfit_id, unnest([start_ts, end_ts]) AS ts FROM sessions)
), shared AS (
    SELECT character_id, outfit_id, elapsed, count(*) OVER (PARTITION BY outfit_id, ts) - 1 AS mates
    FROM sessions
    JOIN stretches USING (outfit_id)
    WHERE start_ts <= ts AND ts < end_ts
)
SELECT character_id, outfit_id, sum(elapsed) / 1e6 AS play_seconds,
    sum(if(mates > 0, elapsed, 0)) / 1e6 AS together_seconds,
    sum(mates * elapsed) / sum(elapsed) AS avg_mates
FROM shared
GROUP BY ALL
