-- The stored cache after the profiles in `fetched`: only memberships are overwritten.
SELECT table_name, id, name, alias, faction_id, world_id, outfit_id, updated
FROM (
    SELECT *, table_name <> 'character_outfit' AS wins FROM $stored_cache
    UNION ALL BY NAME
    SELECT *, table_name = 'character_outfit' AS wins FROM $fetched_cache
)
QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY wins DESC) = 1
