WITH queue AS (
    SELECT place, epoch_us(ingest_ts) AS due_at, unnest([10, 40, 160]) AS batch_size
    FROM $due_queue
    JOIN $events ON seq = due_seq
), waits AS (
    SELECT batch_size, count(*) OVER batch = batch_size AS sent,
        (max(due_at) OVER batch - due_at) / 1e6 AS wait
    FROM queue
    WINDOW batch AS (PARTITION BY batch_size, place // batch_size)
)
SELECT batch_size, count(*) FILTER (sent) // batch_size AS calls,
    count(*) FILTER (NOT sent) AS left_waiting, avg(wait) FILTER (sent) AS avg_wait_seconds,
    max(wait) FILTER (sent) AS max_wait_seconds
FROM waits
GROUP BY batch_size
