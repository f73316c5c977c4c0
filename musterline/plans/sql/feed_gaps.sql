SELECT gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS seconds,
    EXISTS (
        SELECT * FROM service_log
        WHERE kind IN ('disconnect', 'stop') AND logged_at BETWEEN gap_start AND gap_end
    ) AS explained
FROM (
    SELECT lag(ingest_ts) OVER (ORDER BY ingest_ts) AS gap_start, ingest_ts AS gap_end
    FROM feed_frames
)
WHERE gap_end >= gap_start + INTERVAL 15 SECONDS
