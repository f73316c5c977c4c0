SELECT character_id, seq, ingest_ts FROM $events ANTI JOIN $cache_hits USING (seq)
