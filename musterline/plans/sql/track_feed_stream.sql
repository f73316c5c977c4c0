WITH answers AS $raw_answers,
    cached AS (SELECT character_id, updated FROM character_outfit),
    fetched AS $found,
    cache AS $merged_cache,
    present AS $raw_online
SELECT * FROM $gauges
