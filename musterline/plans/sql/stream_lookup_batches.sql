SELECT character_id, due_seq, place // 40 AS batch_no, CAST(place % 40 AS INTEGER) AS pos
FROM $due_queue
QUALIFY count(*) OVER (PARTITION BY batch_no) = 40
