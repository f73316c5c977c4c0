-- Both gauges after the typed feed, starting from nothing.
WITH fetched AS $found_from_empty, cache AS $fetched_cache, present AS $track_online_players
SELECT * FROM $gauges
