SELECT * FROM $cache_misses QUALIFY row_number() OVER (PARTITION BY character_id ORDER BY seq) = 1
