WITH RECURSIVE occurrences AS MATERIALIZED (
    SELECT article_id, word FROM ${labelled_occurrences} WHERE word <> ''
), beliefs(iteration, article_id, given, log_odds) AS (
    SELECT 0, article_id, if(scored > 0, actual_label, NULL), 0::DOUBLE FROM ${article_polarity}
    UNION ALL
    SELECT iteration + 1, article_id, given, sum(ln(in_positive / in_negative))
    FROM (
        SELECT *, (sum(p) OVER (PARTITION BY word) + 1) / (sum(p) OVER () + v) AS in_positive,
                  (sum(1 - p) OVER (PARTITION BY word) + 1) / (sum(1 - p) OVER () + v) AS in_negative
        FROM (
            SELECT *, coalesce(given, 1 / (1 + exp(-log_odds))) AS p,
                   (SELECT count(DISTINCT word) FROM occurrences) AS v
            FROM beliefs JOIN occurrences USING (article_id)
            WHERE iteration < 5
        )
    )
    GROUP BY iteration, article_id, given
)
SELECT article_id, log_odds, if(log_odds >= 0, 'positive', 'negative') AS label
FROM beliefs
WHERE iteration = 5 AND given IS NULL
