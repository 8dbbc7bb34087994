-- The exact score of each lexicon word in each article's raw text.
WITH texts AS (
    -- DuckDB lowercases a dotted capital I to a plain i, where Unicode keeps the dot as a combining mark.
    SELECT article_id,
           lower(replace(title || ' ' || description || ' ' || snippet, chr(304), 'i' || chr(775))) AS body
    FROM articles
    WHERE title IS NOT NULL AND description IS NOT NULL AND snippet IS NOT NULL
), tokens AS (
    SELECT article_id, unnest(found) AS token, generate_subscripts(found, 1) AS pos
    FROM (SELECT article_id, regexp_extract_all(body, '[a-z]+(?:''[a-z]+)?') AS found FROM texts)
), contexts AS (
    SELECT article_id, token, lag(token, 1) OVER reading AS one_back, lag(token, 2) OVER reading AS two_back
    FROM tokens
    WINDOW reading AS (PARTITION BY article_id ORDER BY pos)
), phrases AS (
    SELECT article_id, token,
           if(m.word IS NULL, l.polarity, greatest(-1, least(1, l.polarity * m.factor))) AS strength,
           if(m.word IS NULL, one_back, two_back) AS lead_in
    FROM contexts
    JOIN lexicon l ON l.word = token
    LEFT JOIN modifiers m ON m.word = one_back AND m.kind = 'intensifier'
)
SELECT article_id, token AS word,
       strength * if(
           lead_in LIKE '%n''t' OR lead_in IN (SELECT word FROM modifiers WHERE kind = 'negator'), -0.5, 1.0
       ) AS score
FROM phrases
