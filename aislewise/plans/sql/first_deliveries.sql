-- The earliest delivery of each event.
SELECT *
FROM clickstream_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY landed_at) = 1
