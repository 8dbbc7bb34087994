WITH cleaned AS (
    SELECT article_id,
           rtrim(regexp_replace(
               regexp_replace(lower(title || ' ' || description || ' ' || snippet), '[\t-\r]', ' ', 'g'),
               '[^a-z ]', '', 'g'
           ), ' ') AS body
    FROM articles
    WHERE title IS NOT NULL AND description IS NOT NULL AND snippet IS NOT NULL
), tokenized AS (
    SELECT article_id, if(body = '', [], string_split(body, ' ')) AS tokens FROM cleaned
), kept AS (
    SELECT article_id, list(coalesce(lemma, token) ORDER BY pos) AS words
    FROM (SELECT article_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS pos FROM tokenized)
    LEFT JOIN lemmas ON form = token
    WHERE token = 'not' OR token NOT IN (SELECT word FROM stop_words)
    GROUP BY article_id
)
SELECT article_id, tokens, coalesce(words, []) AS words FROM tokenized LEFT JOIN kept USING (article_id)
