WITH fetched AS (
    SELECT *, (valid_from, response_id, pos) AS turn, valid_from AS fetched_at FROM $ingest_profiles
)
SELECT * FROM $merged_cache
