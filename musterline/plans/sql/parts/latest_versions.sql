-- Each character's newest version.
SELECT *
FROM $versions
QUALIFY row_number() OVER (PARTITION BY character_id ORDER BY valid_from DESC) = 1
