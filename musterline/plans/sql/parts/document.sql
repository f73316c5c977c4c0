-- The document for the gauges in `samples`.
SELECT row_number() OVER (ORDER BY metric = 'online_players', part, line) AS line_no, line
FROM $gauge_lines
