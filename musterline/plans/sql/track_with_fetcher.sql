WITH cache AS (
    SELECT *
    FROM (
        SELECT *, true AS is_merged FROM $store_profile_responses
        UNION ALL BY NAME
        SELECT *, false AS is_merged FROM $stored_cache
    )
    QUALIFY row_number() OVER (
        PARTITION BY table_name, id ORDER BY updated DESC NULLS LAST, is_merged DESC
    ) = 1
), present AS $raw_online
SELECT * FROM $gauges
