WITH samples AS $scrape_gauges
SELECT line FROM $gauge_lines WHERE metric = 'outfit_members_online'
