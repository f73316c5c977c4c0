-- Each scrape with each character who is online then.
SELECT sample_ts, character_id, ingest_ts AS login_ts
FROM (
    SELECT *, lead(ingest_ts, 1, 'infinity') OVER (
        PARTITION BY character_id ORDER BY ingest_ts, seq
    ) AS until
    FROM $changes
)
JOIN $scrapes ON ingest_ts <= sample_ts AND sample_ts < until
WHERE is_login
