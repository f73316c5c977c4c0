WITH fetched AS (
    SELECT v.*, (called_at, call_id, place) AS turn, called_at AS fetched_at
    FROM $drop_failed_batches AS a
    ASOF JOIN $versions AS v ON a.character_id = v.character_id AND a.called_at >= v.valid_from
)
SELECT * FROM $merged_cache
