-- The sender's own time of an event, where it is usable.
CASE WHEN regexp_full_match(event_time, '[0-9]{10}') THEN CAST(event_time AS BIGINT) END
