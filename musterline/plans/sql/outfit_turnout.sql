WITH members AS (
    SELECT *, character_id IN (
        SELECT character_id FROM $logins
        WHERE ingest_ts > (SELECT max(ingest_ts) FROM player_events) - INTERVAL 7 DAYS
    ) AS active
    FROM $latest_versions
    WHERE outfit_id <> 0
)
SELECT outfit_id, outfit_alias AS alias, outfit_name AS name, member_count,
    count(*) OVER outfit AS known_members, count(*) FILTER (active) OVER outfit AS active_members,
    if(member_count > 0, active_members / member_count, NULL) AS turnout
FROM members
WINDOW outfit AS (PARTITION BY outfit_id)
QUALIFY row_number() OVER (outfit ORDER BY valid_from DESC, version_id DESC) = 1
