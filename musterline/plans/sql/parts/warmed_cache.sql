-- The stored cache after every version of the directory has been written to it.
WITH fetched AS (
    SELECT *, (valid_from, version_id) AS turn, valid_from AS fetched_at FROM profile_versions
)
SELECT * FROM $merged_cache
