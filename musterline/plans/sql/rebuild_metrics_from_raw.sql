WITH answers AS $raw_answers,
    cached AS $no_memberships,
    fetched AS $found,
    cache AS $fetched_cache,
    present AS $raw_online,
    samples AS $gauges
SELECT * FROM $document
