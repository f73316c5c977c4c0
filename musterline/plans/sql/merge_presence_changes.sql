WITH both_ends AS (
    SELECT character_id, last_seq, o.character_id IS NOT NULL AS at_start,
        coalesce(online, true) AS at_end
    FROM online_players AS o
    FULL JOIN $presence USING (character_id)
)
SELECT character_id,
    CASE WHEN at_start AND at_end THEN 'kept' WHEN at_end THEN 'added' ELSE 'removed' END AS change,
    last_seq
FROM both_ends
WHERE at_start OR at_end
