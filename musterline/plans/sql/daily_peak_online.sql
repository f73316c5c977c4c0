WITH pieces AS (
    SELECT *, unnest(range(date_trunc('day', start_ts), end_ts, INTERVAL 1 DAY)) AS midnight
    FROM $sessions_until_now
    WHERE start_ts < end_ts
), edges AS (
    SELECT world_id, midnight, unnest([greatest(start_ts, midnight), end_ts]) AS ts,
        unnest([1, -1]) AS change
    FROM pieces
), levels AS (
    SELECT *, sum(change) OVER (PARTITION BY world_id, midnight ORDER BY ts) AS online FROM edges
)
SELECT world_id, midnight::DATE AS day, CAST(online AS BIGINT) AS peak_online, ts AS peak_ts
FROM levels
QUALIFY row_number() OVER (PARTITION BY world_id, midnight ORDER BY online DESC, ts) = 1
