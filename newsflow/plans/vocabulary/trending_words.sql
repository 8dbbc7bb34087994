WITH weekly AS (
    SELECT week_start, word, count(*) AS articles, avg(actual_label) AS positive_share
    FROM ${dated_word_uses}
    GROUP BY ALL
), compared AS (
    SELECT w.*, coalesce(p.articles, 0) AS prior_articles, (w.articles + 1) / (prior_articles + 1) AS growth
    FROM weekly w LEFT JOIN weekly p ON p.word = w.word AND p.week_start = w.week_start - 7
)
SELECT week_start,
       row_number() OVER (PARTITION BY week_start ORDER BY growth DESC, articles DESC, word)::INT AS place,
       word, articles, prior_articles, growth, positive_share
FROM compared
WHERE articles >= 3 AND growth > 1
QUALIFY place <= 20
