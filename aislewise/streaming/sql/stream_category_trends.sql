SELECT to_timestamp((floor(event_second / 900) - back) * 900) AS window_start, category,
       count(*) AS event_count, sum(event_weight)::BIGINT AS interest
FROM {{enriched_events}}, range(4) quarters(back)
WHERE event_time IS NOT NULL
GROUP BY ALL
