WITH sessions AS $member_sessions
SELECT outfit_id, count(*) AS peak_online, peak_ts
FROM (SELECT DISTINCT outfit_id, start_ts AS peak_ts FROM sessions)
JOIN sessions USING (outfit_id)
WHERE start_ts <= peak_ts AND peak_ts < end_ts
GROUP BY outfit_id, peak_ts
QUALIFY row_number() OVER (PARTITION BY outfit_id ORDER BY count(*) DESC, peak_ts) = 1
