WITH days AS (SELECT sample_ts::DATE AS day, count(*) AS scrapes FROM $scrapes GROUP BY ALL)
SELECT day, alias, name, faction, server, scrapes, count(*) AS scrapes_online,
    if(count(*) = scrapes, min(online), 0) AS min_online, sum(online) / scrapes AS avg_online,
    max(online) AS max_online
FROM $outfit_gauge_history
JOIN days ON day = sample_ts::DATE
GROUP BY day, alias, name, faction, server, scrapes
