WITH RECURSIVE links AS MATERIALIZED (
    SELECT article_id, word, polarity::DOUBLE AS seed
    FROM (SELECT DISTINCT article_id, unnest(words) AS word FROM ${article_words})
    LEFT JOIN lexicon USING (word)
    WHERE word <> ''
), spread(iteration, word, seed, articles, score) AS (
    SELECT 0, word, seed, count(*), coalesce(seed, 0) FROM links GROUP BY word, seed
    UNION ALL
    SELECT iteration + 1, word, seed, count(*), coalesce(seed, avg(article_score))
    FROM (
        SELECT iteration, word, links.seed, avg(score) OVER (PARTITION BY article_id) AS article_score
        FROM spread JOIN links USING (word)
        WHERE iteration < 5
    )
    GROUP BY iteration, word, seed
)
SELECT word, articles, score FROM spread WHERE iteration = 5 AND seed IS NULL
