WITH cache AS $stored_cache, present AS (SELECT * FROM online_players)
SELECT * FROM $gauges
