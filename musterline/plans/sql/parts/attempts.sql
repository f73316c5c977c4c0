-- The `answers` that the latest earlier refresh, in `fetched` or else in `cached`, does not cover.
SELECT a.seq, a.ingest_ts, a.character_id, a.version_id
FROM answers AS a
ASOF LEFT JOIN fetched AS f ON a.character_id = f.character_id AND a.seq > f.seq
LEFT JOIN cached AS c ON a.character_id = c.character_id
WHERE coalesce(f.ingest_ts, c.updated, '-infinity') <= a.ingest_ts - INTERVAL 48 HOURS
