-- Per character and instant, the version recorded last.
SELECT *
FROM profile_versions
QUALIFY row_number() OVER (PARTITION BY character_id, valid_from ORDER BY version_id DESC) = 1
