WITH turns AS (
    SELECT * FROM $changes
    QUALIFY is_login
    <> lag(is_login, 1, false) OVER (PARTITION BY character_id ORDER BY ingest_ts, seq)
)
SELECT seq AS login_seq, character_id, world_id, ingest_ts AS start_ts,
    lead(seq) OVER in_order AS logout_seq, lead(ingest_ts) OVER in_order AS end_ts,
    (epoch_us(end_ts) - epoch_us(ingest_ts)) / 1e6 AS seconds
FROM turns
WINDOW in_order AS (PARTITION BY character_id ORDER BY ingest_ts, seq)
QUALIFY is_login
