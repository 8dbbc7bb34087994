WITH occurrences AS ${split_occurrences}, totals AS (
    SELECT count(*) FILTER (label = 'positive') AS p, count(*) FILTER (label = 'negative') AS n,
           count(DISTINCT word) AS v,
           ln((count(DISTINCT article_id) FILTER (label = 'positive') + 1)
               / (count(DISTINCT article_id) FILTER (label = 'negative') + 1)) AS prior_odds
    FROM occurrences
    WHERE split = 'train'
)
SELECT article_id,
       prior_odds + sum(
           if(positive + negative = 0, 0, ln((positive + 1) / (p + v)) - ln((negative + 1) / (n + v)))
       ) AS log_odds,
       (log_odds >= 0)::INT AS predicted_label, actual_label
FROM occurrences, totals
WHERE split = 'test'
GROUP BY article_id, actual_label, prior_odds
