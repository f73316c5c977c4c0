WITH visits AS (
    SELECT DISTINCT world_id, character_id, ingest_ts::DATE AS seen,
        min(ingest_ts::DATE) OVER (PARTITION BY world_id, character_id) AS first_seen
    FROM $logins
), days AS (
    SELECT world_id,
        unnest(generate_series(min(seen), (SELECT max(seen) FROM visits), INTERVAL 1 DAY))::DATE
            AS day
    FROM visits
    GROUP BY world_id
)
SELECT world_id, day, count(*) FILTER (seen = day) AS active_1d,
    count(DISTINCT character_id) FILTER (day - seen BETWEEN 0 AND 6) AS active_7d,
    count(DISTINCT character_id) FILTER (day - seen BETWEEN 0 AND 27) AS active_28d,
    count(DISTINCT character_id) FILTER (first_seen = day) AS newcomers
FROM days
JOIN visits USING (world_id)
GROUP BY world_id, day
