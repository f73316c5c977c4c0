WITH samples AS $scrape_gauges
SELECT * FROM $document
