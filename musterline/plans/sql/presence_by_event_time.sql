WITH timed AS (
    SELECT *, coalesce($sent_seconds, $arrival_seconds) AS own_time,
        max(own_time) OVER (PARTITION BY character_id ORDER BY seq) AS latest_so_far
    FROM $changes
)
SELECT character_id, last(is_login ORDER BY seq) AS online_by_arrival,
    last(is_login ORDER BY own_time, seq) AS online_by_event_time,
    count(*) FILTER (own_time < latest_so_far) AS out_of_order
FROM timed
GROUP BY character_id
