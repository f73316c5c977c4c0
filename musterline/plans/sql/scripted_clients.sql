WITH gaps AS (
    SELECT character_id, count(*) OVER (PARTITION BY character_id) AS logins,
        epoch_us(ingest_ts)
            - epoch_us(lag(ingest_ts) OVER (PARTITION BY character_id ORDER BY ingest_ts)) AS gap
    FROM $logins
)
SELECT character_id, logins, (gap + 30000000) // 60000000 AS period_minutes, count(*) AS repeats
FROM gaps
WHERE gap IS NOT NULL
GROUP BY ALL
HAVING repeats >= 5 AND repeats > (logins - 1) / 2
