-- Each element of each response's list, with its texts, its numbers and whether a type is wrong.
WITH lists AS (
    SELECT *, json_extract(doc, '$.character_list[*]') AS elements FROM $responses
), elements AS (
    SELECT response_id, valid_from, unnest(elements) AS record,
        CAST(generate_subscripts(elements, 1) - 1 AS INTEGER) AS pos,
        [
            '/outfit/leader_character_id', '/outfit/member_count', '/outfit/outfit_id',
            '/outfit/outfit_id_merged', '/outfit/time_created',
            '/character_id', '/faction_id', '/world_id',
            '/name/first', '/outfit/alias', '/outfit/name'
        ] AS paths
    FROM lists
), texts AS (
    SELECT *, [coalesce(json_extract_string(record, path), '') FOR path IN paths] AS texts
    FROM elements
)
SELECT *, texts[1] <> '' AS has_leader, texts[8] <> '' AS has_world,
    [
        CASE WHEN regexp_full_match(digits, '[+-]?[0-9]+') THEN try_cast(digits AS BIGINT) END
        FOR digits IN texts[1:8]
    ] AS numbers,
    json_type(record) IS DISTINCT FROM 'OBJECT'
        OR NOT list_has_all(['OBJECT', 'NULL'], json_type(record, ['/name', '/outfit']))
        OR NOT list_has_all(['VARCHAR', 'NULL'], [json_type(record, path) FOR path IN paths])
        AS mistyped
FROM texts
