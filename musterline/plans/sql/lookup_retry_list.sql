WITH asked AS (
    SELECT *, count(*) FILTER (error_text IS NULL) OVER (
        PARTITION BY character_id ORDER BY called_at DESC, call_id DESC
    ) AS answers_since
    FROM (
        SELECT DISTINCT call_id, called_at, error_text, unnest(character_ids) AS character_id
        FROM lookup_calls
    )
)
SELECT character_id, count(*) AS failed_calls, min(called_at) AS due_since,
    last(call_id ORDER BY called_at, call_id) AS last_call_id,
    suffix(last(error_text ORDER BY called_at, call_id), 'connection reset by peer') AS was_reset
FROM asked
WHERE character_id IS NOT NULL AND answers_since = 0
GROUP BY character_id
