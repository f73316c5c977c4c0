-- An empty cache.
SELECT CAST(NULL AS BIGINT) AS character_id, CAST(NULL AS TIMESTAMPTZ) AS updated LIMIT 0
