WITH totals AS (
    SELECT sample_ts, server, CAST(sum(online) AS BIGINT) AS online
    FROM $population_gauge_history
    GROUP BY ALL
), grid AS (
    SELECT sample_ts, unnest((SELECT list(DISTINCT server) FROM totals)) AS server FROM $scrapes
)
SELECT server, CAST(isodow(sample_ts) AS INTEGER) AS weekday,
    CAST(hour(sample_ts) AS INTEGER) AS hour_of_day, count(*) AS scrapes,
    avg(coalesce(online, 0)) AS avg_online, max(coalesce(online, 0)) AS max_online
FROM grid
LEFT JOIN totals USING (sample_ts, server)
GROUP BY ALL
