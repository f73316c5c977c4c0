SELECT sample_ts, $sample_line || ' ' || CAST(floor(epoch_us(sample_ts) / 1000) AS BIGINT) AS line
FROM (
    SELECT 'outfit_members_online' AS metric, * FROM $outfit_gauge_history
    UNION ALL BY NAME
    SELECT 'online_players' AS metric, * FROM $population_gauge_history
)
