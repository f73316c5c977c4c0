WITH records AS $records,
malformed AS (
    SELECT response_id
    FROM $responses
    WHERE json_type(doc) IS DISTINCT FROM 'OBJECT'
        OR json_type(doc, '/character_list') NOT IN ('ARRAY', 'NULL')
    UNION
    SELECT response_id FROM records WHERE mistyped
), defects AS (
    SELECT response_id, -1 AS pos, 'bad_json' AS defect FROM malformed
    UNION ALL
    SELECT response_id, pos, unnest([
        CASE WHEN NOT has_world THEN 'missing_world' END,
        CASE
            WHEN json_type(record, '/outfit') = 'OBJECT' AND NOT has_leader THEN 'missing_leader'
        END,
        [
            'bad_' || split_part(paths[n], '/', -1) FOR n IN range(1, 9)
            IF numbers[n] IS NULL AND (n > 5 OR has_leader) AND (n < 8 OR has_world)
        ][1]
    ])
    FROM records
    ANTI JOIN malformed USING (response_id)
)
SELECT *, defect LIKE 'bad%' AS voids FROM defects WHERE defect IS NOT NULL
