WITH answers AS $answers,
    cached AS (SELECT character_id, updated FROM character_outfit),
    fetched AS $found
SELECT * FROM $merged_cache
