-- The header and sample lines of the gauges in `samples`.
SELECT *
FROM (
    VALUES
        ('outfit_members_online', 1,
            '# HELP outfit_members_online Number of members currently online from an outfit.'),
        ('outfit_members_online', 2, '# TYPE outfit_members_online gauge'),
        ('online_players', 1, '# HELP online_players Number of players online.'),
        ('online_players', 2, '# TYPE online_players gauge')
) AS headers (metric, part, line)
UNION ALL
SELECT metric, 3, $sample_line FROM samples
