-- Each change of a character's outfit.
SELECT character_id, valid_from, outfit_id AS to_outfit_id,
    lag(outfit_id) OVER (PARTITION BY character_id ORDER BY valid_from) AS from_outfit_id
FROM $versions
QUALIFY from_outfit_id <> to_outfit_id
