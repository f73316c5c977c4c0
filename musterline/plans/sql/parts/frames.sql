-- Each distinct frame with its outcome and its decoded fields.
WITH parsed AS (
    SELECT DISTINCT *, CASE WHEN json_valid(frame) THEN frame END AS doc FROM feed_frames
), fields AS (
    SELECT *,
        [
            CASE WHEN regexp_full_match(id, '[+-]?[0-9]+') THEN try_cast(id AS BIGINT) END
            FOR id IN json_extract_string(doc, ['/payload/character_id', '/payload/world_id'])
        ] AS ids,
        coalesce(json_type(doc, '/payload'), 'NULL') AS payload_type,
        json_type(doc, [
            '/payload/character_id', '/payload/world_id',
            '/payload/event_name', '/payload/timestamp'
        ]) AS types
    FROM parsed
)
SELECT seq, ingest_ts, frame, ids[1] AS character_id, ids[2] AS world_id,
    json_extract_string(doc, '/payload/event_name') AS event_name,
    json_extract_string(doc, '/payload/timestamp') AS event_time,
    CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN payload_type = 'NULL' THEN 'no_character'
        WHEN payload_type <> 'OBJECT'
            OR NOT list_has_all(['VARCHAR', 'NULL'], types) THEN 'bad_json'
        WHEN ids[1] IS NULL THEN 'bad_character_id'
        WHEN ids[2] IS NULL THEN 'bad_world_id'
        WHEN ids[1] = 0 THEN 'no_character'
        ELSE 'event'
    END AS outcome
FROM fields
