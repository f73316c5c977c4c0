SELECT place // 40 AS batch_no, string_agg(character_id, ',' ORDER BY place) AS character_ids,
    CAST(count(*) AS INTEGER) AS id_count, count(*) = 40 AS is_full
FROM $due_queue
GROUP BY batch_no
