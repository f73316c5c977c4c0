-- Each event of the raw feed with the profile that the raw responses give for its time.
WITH versions AS (
    SELECT *
    FROM $ingest_profiles
    QUALIFY row_number() OVER (
        PARTITION BY character_id, valid_from ORDER BY response_id DESC, pos DESC
    ) = 1
)
SELECT e.seq, e.ingest_ts, v.*
FROM $ingest_frames AS e
ASOF JOIN versions AS v ON e.character_id = v.character_id AND e.ingest_ts >= v.valid_from
