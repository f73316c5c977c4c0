SELECT date_trunc('hour', ingest_ts) AS hour_start, outcome, count(*) AS frames,
    max(seq) AS last_seq
FROM $frames
GROUP BY ALL
