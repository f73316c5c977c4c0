WITH RECURSIVE lifetimes AS (
    SELECT unnest([6, 24, 48, 168]) AS ttl_hours
), answers AS (
    SELECT seq, ingest_ts, character_id, outfit_id, unnest([6, 24, 48, 168]) AS ttl_hours
    FROM $answers
), chain AS (
    SELECT ttl_hours, character_id, min(seq) AS seq, arg_min(ingest_ts, seq) AS ingest_ts,
        arg_min(outfit_id, seq) AS outfit_id
    FROM answers
    WHERE outfit_id IS NOT NULL
    GROUP BY ttl_hours, character_id
    UNION ALL
    SELECT ttl_hours, character_id, min(a.seq), arg_min(a.ingest_ts, a.seq),
        arg_min(a.outfit_id, a.seq)
    FROM chain AS c
    JOIN answers AS a USING (ttl_hours, character_id)
    WHERE a.outfit_id IS NOT NULL
        AND a.seq > c.seq
        AND epoch_us(c.ingest_ts) <= epoch_us(a.ingest_ts) - a.ttl_hours * 3600000000
    GROUP BY ttl_hours, character_id
), rated AS (
    SELECT a.ttl_hours, a.outfit_id, c.outfit_id AS remembered,
        coalesce(c.ingest_ts > a.ingest_ts - to_hours(a.ttl_hours), false) AS hit
    FROM answers AS a
    ASOF LEFT JOIN chain AS c
        ON a.ttl_hours = c.ttl_hours AND a.character_id = c.character_id AND a.seq > c.seq
)
SELECT ttl_hours, count(*) FILTER (hit) AS hits,
    count(*) FILTER (NOT hit AND outfit_id IS NOT NULL) AS found,
    count(*) FILTER (NOT hit AND outfit_id IS NULL) AS failed,
    count(*) FILTER (hit AND outfit_id <> remembered) AS wrong_hits
FROM lifetimes
LEFT JOIN rated USING (ttl_hours)
GROUP BY ttl_hours
