WITH sessions AS (
    SELECT *, start_ts::DATE AS day, epoch_us(end_ts) - epoch_us(start_ts) AS played,
        day - CAST(dense_rank() OVER (PARTITION BY character_id ORDER BY day) AS INTEGER) AS streak
    FROM $sessions_until_now
), streaks AS (
    SELECT *, count(DISTINCT day) OVER (PARTITION BY character_id, streak) AS streak_days
    FROM sessions
)
SELECT character_id, count(*) AS sessions, sum(played) / 1e6 AS play_seconds,
    max(played) / 1e6 AS longest_seconds, min(start_ts) AS first_start, max(start_ts) AS last_start,
    count(DISTINCT day) AS active_days, max(streak_days) AS longest_streak
FROM streaks
GROUP BY character_id
