SELECT character_id, outfit_id, updated
FROM (
    SELECT character_id, outfit_id, valid_from AS updated, true AS is_new FROM $latest_versions
    UNION ALL
    SELECT character_id, outfit_id, updated, false FROM character_outfit
)
QUALIFY row_number() OVER (
    PARTITION BY character_id ORDER BY updated DESC NULLS LAST, is_new DESC
) = 1
