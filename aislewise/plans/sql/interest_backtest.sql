WITH dates AS (
    SELECT DATE '2024-01-03' + n::INT AS test_date, epoch(test_date) AS clock FROM range(28) days(n)
), intent AS (
    SELECT test_date, customer_id, category, sum(event_weight * pow(0.5, (clock - event_second) / 172800)) AS score
    FROM dates
    JOIN {{enriched_events}}
      ON epoch(landed_at) < clock AND epoch(event_time) < clock AND epoch(event_time) > clock - 7 * 86400
    GROUP BY ALL
), interests AS (
    SELECT test_date, customer_id, list(category ORDER BY round(score, 9) DESC, category NULLS LAST)[1:3] AS top
    FROM intent
    GROUP BY ALL
), bought AS (
    SELECT DISTINCT transaction_id, customer_id, category, (purchase_date AT TIME ZONE 'UTC')::DATE AS test_date
    FROM purchase_history
    JOIN products USING (product_id)
    WHERE customer_id IS NOT NULL AND category IS NOT NULL
)
SELECT test_date,
       count(transaction_id) AS purchases,
       count(top) AS with_interests,
       count(*) FILTER (category = top[1]) AS top1_hits,
       count(*) FILTER (list_contains(top, category)) AS top3_hits
FROM dates
LEFT JOIN bought USING (test_date)
LEFT JOIN interests USING (test_date, customer_id)
GROUP BY test_date
