-- The arrival time of an event, cut down to whole seconds.
CAST(floor(epoch(ingest_ts)) AS BIGINT)
