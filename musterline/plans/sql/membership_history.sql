WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY character_id ORDER BY valid_from)
        - row_number() OVER (PARTITION BY character_id, outfit_id ORDER BY valid_from) AS spell
    FROM $versions
), spells AS (
    SELECT character_id, outfit_id, min(valid_from) AS valid_from, count(*) AS versions
    FROM numbered
    GROUP BY character_id, outfit_id, spell
)
SELECT character_id, valid_from,
    lead(valid_from) OVER (PARTITION BY character_id ORDER BY valid_from) AS valid_to,
    outfit_id, versions
FROM spells
