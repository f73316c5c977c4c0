-- The instants at which a monitor asked for the gauges.
SELECT DISTINCT logged_at AS sample_ts FROM service_log WHERE kind = 'scrape'
