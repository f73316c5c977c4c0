SELECT * FROM character_outfit
WHERE updated > TIMESTAMPTZ '2025-03-03 00:00:00+00' - INTERVAL 48 HOURS
