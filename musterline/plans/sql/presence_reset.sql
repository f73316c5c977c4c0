SELECT character_id, is_login AS online, seq AS last_seq, ingest_ts AS last_ts
FROM $changes
WHERE ingest_ts >= (
    SELECT coalesce(max(logged_at), '-infinity') FROM service_log WHERE kind = 'start'
)
QUALIFY row_number() OVER (PARTITION BY character_id ORDER BY seq DESC) = 1
