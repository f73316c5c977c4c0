SELECT outfit_id, coalesce(o.alias, '') AS stored_alias, coalesce(o.name, '') AS stored_name,
    outfit_alias AS latest_alias, outfit_name AS latest_name
FROM outfit_names AS o
JOIN profile_versions ON outfit_id = id
WHERE id <> 0
QUALIFY row_number() OVER (PARTITION BY id ORDER BY valid_from DESC, version_id DESC) = 1
    AND (stored_alias <> latest_alias OR stored_name <> latest_name)
