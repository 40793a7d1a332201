WITH starts AS (
    SELECT session_id, customer_id, min(event_time) AS started_at
    FROM clickstream_events
    WHERE session_id IS NOT NULL
    GROUP BY ALL
), intent AS (
    SELECT s.session_id, s.customer_id, started_at, category,
           sum(event_weight * pow(0.5, (floor(epoch(started_at)) - event_second) / 172800)) AS intent_score
    FROM starts s
    JOIN {{enriched_events}} e
      ON e.customer_id = s.customer_id
     AND event_time < started_at
     AND epoch(event_time) > (floor(epoch(started_at) / 86400) - 7) * 86400
    GROUP BY ALL
)
SELECT session_id, customer_id,
       row_number() OVER (
           PARTITION BY session_id, customer_id ORDER BY round(intent_score, 9) DESC, category NULLS LAST
       )::INT AS rank,
       started_at, category, intent_score
FROM intent
QUALIFY rank <= 3
