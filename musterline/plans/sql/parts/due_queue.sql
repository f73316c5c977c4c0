-- Those whom the feed finds missing or stale in the stored cache, numbered from 0.
SELECT character_id, min(seq) AS due_seq, row_number() OVER (ORDER BY min(seq)) - 1 AS place
FROM $events
LEFT JOIN character_outfit USING (character_id)
WHERE updated IS NULL OR updated <= ingest_ts - INTERVAL 48 HOURS
GROUP BY character_id
