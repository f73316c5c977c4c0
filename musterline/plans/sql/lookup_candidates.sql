SELECT seq, ingest_ts, character_id FROM $events
