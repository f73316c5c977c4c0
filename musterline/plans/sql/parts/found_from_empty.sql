-- The successful lookups of the typed feed, starting from an empty cache.
WITH answers AS $answers, cached AS $no_memberships
SELECT * FROM $found
