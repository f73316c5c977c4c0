SELECT character_id, seq, ingest_ts, place // 40 AS batch_no, CAST(place % 40 AS INTEGER) AS pos,
    count(*) OVER (PARTITION BY place // 40) = 40 AS is_full
FROM (SELECT *, row_number() OVER (ORDER BY seq) - 1 AS place FROM $distinct_candidates)
