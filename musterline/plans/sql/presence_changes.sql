SELECT seq, ingest_ts, character_id, is_login FROM $changes
