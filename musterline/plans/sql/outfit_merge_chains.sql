WITH RECURSIVE pointers AS (
    SELECT outfit_id AS id, nullif(nullif(outfit_id_merged, 0), outfit_id) AS target
    FROM profile_versions
    WHERE outfit_id <> 0
    QUALIFY row_number() OVER (PARTITION BY outfit_id ORDER BY valid_from DESC, version_id DESC) = 1
), walks AS (
    SELECT [id] AS path FROM pointers
    UNION ALL
    SELECT list_append(path, target)
    FROM walks
    JOIN pointers ON id = path[-1]
    WHERE target IS NOT NULL AND NOT list_contains(path, target)
), finished AS (
    SELECT path FROM walks LEFT JOIN pointers ON id = path[-1] WHERE target IS NULL
)
SELECT id AS outfit_id, path[-1] AS final_outfit_id, CAST(len(path) - 1 AS INTEGER) AS hops,
    path IS NULL AS endless
FROM pointers
LEFT JOIN finished ON path[1] = id
