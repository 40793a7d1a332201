WITH terms AS (
    SELECT translate(search_term, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
           trim(regexp_replace(lowered, ' +', ' ', 'g'), ' ') AS term
    FROM clickstream_events
    WHERE event_type = 'search'
)
SELECT term, count(*) AS searches, (sum(count(*)) OVER ())::BIGINT AS total_searches
FROM terms
WHERE term <> ''
GROUP BY term
QUALIFY searches * 200 >= total_searches
