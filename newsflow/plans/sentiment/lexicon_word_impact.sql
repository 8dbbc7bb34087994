WITH uses AS (
    SELECT *, sum(score) OVER (PARTITION BY article_id) AS total,
              sum(score) OVER (PARTITION BY article_id, word) AS own
    FROM ${word_scores}
)
SELECT word, count(*) AS uses, count(DISTINCT article_id) AS articles,
       count(DISTINCT article_id) FILTER ((total >= 0) <> (total >= own)) AS decisive, avg(score) AS mean_score
FROM uses
GROUP BY word
