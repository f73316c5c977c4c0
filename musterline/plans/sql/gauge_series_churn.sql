WITH daily AS (
    SELECT *, list(day) OVER (PARTITION BY alias, name, faction, server) AS days
    FROM $outfit_gauge_daily
)
SELECT day, count(*) AS series, count(*) FILTER (day = list_min(days)) AS new_series,
    count(*) FILTER (day > list_min(days) AND NOT list_contains(days, day - 1)) AS returning_series,
    CAST(sum(scrapes_online) AS BIGINT) AS samples
FROM daily
GROUP BY day
