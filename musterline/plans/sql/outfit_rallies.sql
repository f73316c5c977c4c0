WITH arrivals AS (
    SELECT outfit_id, character_id, ingest_ts, ingest_ts - INTERVAL 15 MINUTES AS since
    FROM $logins
    JOIN character_outfit USING (character_id)
    WHERE outfit_id <> 0
), crowds AS (
    SELECT outfit_id, a.ingest_ts::DATE AS day, count(DISTINCT b.character_id) AS members,
        a.ingest_ts AS rally_ts
    FROM arrivals AS a
    JOIN arrivals AS b USING (outfit_id)
    WHERE b.ingest_ts > a.since AND b.ingest_ts <= a.ingest_ts
    GROUP BY ALL
)
SELECT * FROM crowds
WHERE members >= 3
QUALIFY row_number() OVER (PARTITION BY outfit_id, day ORDER BY members DESC, rally_ts) = 1
