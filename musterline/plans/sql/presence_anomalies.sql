SELECT ingest_ts::DATE AS day, world_id, count(*) FILTER (is_login) AS logins,
    count(*) FILTER (NOT is_login) AS logouts,
    count(*) FILTER (is_login AND after_login) AS repeated_logins,
    count(*) FILTER (NOT is_login AND NOT after_login) AS stray_logouts
FROM (
    SELECT *, lag(is_login, 1, false) OVER (PARTITION BY character_id ORDER BY seq) AS after_login
    FROM $changes
)
GROUP BY ALL
