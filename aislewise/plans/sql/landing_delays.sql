-- How many seconds each event took to land.
SELECT (landed_at AT TIME ZONE 'UTC')::DATE AS landed_date, (epoch_us(landed_at) - epoch_us(event_time)) / 1e6 AS delay
FROM {{first_deliveries}}
WHERE event_time IS NOT NULL
