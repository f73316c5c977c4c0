WITH instants AS (
    SELECT sample_ts, (
        SELECT max(logged_at) FROM service_log WHERE kind = 'start' AND logged_at <= sample_ts
    ) AS started_at
    FROM $scrapes
)
SELECT sample_ts, started_at, count(login_ts) AS online_true,
    count(login_ts) FILTER (started_at IS NULL OR login_ts >= started_at) AS online_seen,
    count(login_ts) FILTER (login_ts < started_at) AS missed
FROM instants
LEFT JOIN $online_at_scrapes USING (sample_ts)
GROUP BY ALL
