WITH samples AS $population_gauge_history,
shares AS (
    SELECT sample_ts::DATE AS day, server, faction,
        online / sum(online) OVER (PARTITION BY sample_ts, server) AS share,
        count(DISTINCT sample_ts) OVER (PARTITION BY sample_ts::DATE, server) AS scrapes,
        NOT EXISTS (
            SELECT * FROM samples AS rival
            WHERE rival.sample_ts = own.sample_ts AND rival.server = own.server
                AND rival.faction <> own.faction AND rival.online >= own.online
        ) AS leads
    FROM samples AS own
)
SELECT day, server, faction, scrapes, sum(share) / scrapes AS avg_share, max(share) AS max_share,
    count(*) FILTER (leads) AS scrapes_led
FROM shares
GROUP BY day, server, faction, scrapes
