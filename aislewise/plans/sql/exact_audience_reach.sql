-- The true figures that the reach estimates are held to.
SELECT reach_date, category, count(*) AS event_count, count(DISTINCT customer_id) AS reach
FROM (SELECT DATE '2024-01-01' + n::INT AS reach_date FROM range(31) days(n))
JOIN clickstream_events ON (event_time AT TIME ZONE 'UTC')::DATE BETWEEN reach_date - 6 AND reach_date
WHERE customer_id IS NOT NULL AND category IS NOT NULL
GROUP BY ALL
