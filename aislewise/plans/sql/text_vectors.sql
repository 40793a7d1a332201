-- The summed word vectors of the including statement's texts(text). Texts without a direction have no row.
WITH words AS (
    SELECT text, lower(unnest(regexp_extract_all(text, '[A-Za-z0-9]+'))) AS token
    FROM (SELECT DISTINCT text FROM texts)
), components AS (
    SELECT text, generate_subscripts(embedding, 1) AS axis, unnest(embedding)::DOUBLE AS component
    FROM words
    JOIN token_vectors USING (token)
), axes AS (
    SELECT text, axis, sum(component) AS total, count(*) AS known_tokens FROM components GROUP BY ALL
)
SELECT text, known_tokens, list(total ORDER BY axis) AS vector
FROM axes
GROUP BY text, known_tokens
HAVING bool_or(total <> 0)
