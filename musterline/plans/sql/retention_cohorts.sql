WITH visits AS (
    SELECT character_id, date_trunc('week', ingest_ts)::DATE AS week, ingest_ts FROM $logins
), members AS (
    SELECT f.character_id, cohort_week, coalesce(outfit_id, 0) <> 0 AS in_outfit,
        unnest(range(((SELECT max(week) FROM visits) - cohort_week) // 7 + 1))::INTEGER AS week_no
    FROM (
        SELECT character_id, min(week) AS cohort_week, min(ingest_ts) AS ts FROM visits GROUP BY 1
    ) AS f
    ASOF LEFT JOIN $versions AS v ON f.character_id = v.character_id AND f.ts >= v.valid_from
)
SELECT cohort_week, in_outfit, week_no, count(DISTINCT m.character_id) AS cohort_size,
    count(DISTINCT v.character_id) AS active, active / cohort_size AS retention
FROM members AS m
LEFT JOIN visits AS v ON v.character_id = m.character_id AND week = cohort_week + 7 * week_no
GROUP BY cohort_week, in_outfit, week_no
