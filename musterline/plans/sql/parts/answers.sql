-- Each event with what the directory would answer then, null if nothing.
SELECT e.seq, e.ingest_ts, e.character_id, v.* EXCLUDE (character_id)
FROM $events AS e
ASOF LEFT JOIN $versions AS v ON e.character_id = v.character_id AND e.ingest_ts >= v.valid_from
