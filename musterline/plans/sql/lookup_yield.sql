WITH calls AS (
    SELECT DISTINCT *,
        CASE
            WHEN error_text IS NULL THEN 'ok'
            WHEN suffix(error_text, 'connection reset by peer') THEN 'dropped'
            ELSE 'fatal'
        END AS outcome
    FROM lookup_calls
), asked AS (
    SELECT call_id, unnest(character_ids) AS id FROM calls
)
SELECT call_id, outcome, count(DISTINCT id) AS requested,
    count(DISTINCT id) FILTER (outcome = 'ok' AND valid_from <= called_at) AS returned
FROM calls
LEFT JOIN asked USING (call_id)
LEFT JOIN profile_versions ON character_id = id
GROUP BY call_id, outcome
