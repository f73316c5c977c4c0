WITH seen AS (
    SELECT seq, world_id, date_trunc('hour', ingest_ts) AS hour_start FROM $logins
), grid AS (
    SELECT world_id,
        unnest((
            SELECT generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR) FROM seen
        )) AS hour_start
    FROM (SELECT DISTINCT world_id FROM seen)
), counts AS (
    SELECT world_id, hour_start, count(seq) AS logins
    FROM grid
    LEFT JOIN seen USING (world_id, hour_start)
    GROUP BY ALL
)
SELECT c.world_id, c.hour_start, c.logins, quantile_disc(past.logins, 0.5) AS baseline,
    CASE
        WHEN c.logins > 2 * baseline + 10 THEN 'surge'
        WHEN baseline > 2 * c.logins + 10 THEN 'drop'
        ELSE 'normal'
    END AS verdict
FROM (SELECT *, hour_start - to_hours(unnest(range(24, 169, 24))) AS earlier FROM counts) AS c
JOIN counts AS past ON past.world_id = c.world_id AND past.hour_start = c.earlier
GROUP BY c.world_id, c.hour_start, c.logins
HAVING count(*) = 7
