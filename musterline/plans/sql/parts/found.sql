-- The successful lookups among `answers`, starting from the memberships in `cached`.
WITH RECURSIVE chain AS (
    SELECT a.character_id, min(a.seq) AS seq, arg_min(a.ingest_ts, a.seq) AS ingest_ts
    FROM answers AS a
    LEFT JOIN cached AS c USING (character_id)
    WHERE a.outfit_id IS NOT NULL
        AND (c.updated IS NULL OR c.updated <= a.ingest_ts - INTERVAL 48 HOURS)
    GROUP BY a.character_id
    UNION ALL
    SELECT a.character_id, min(a.seq), arg_min(a.ingest_ts, a.seq)
    FROM chain AS c
    JOIN answers AS a USING (character_id)
    WHERE a.outfit_id IS NOT NULL
        AND a.seq > c.seq
        AND c.ingest_ts <= a.ingest_ts - INTERVAL 48 HOURS
    GROUP BY a.character_id
)
SELECT *, seq AS turn, ingest_ts AS fetched_at FROM answers WHERE seq IN (SELECT seq FROM chain)
