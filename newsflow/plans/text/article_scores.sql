-- How many lexicon words each article's raw text has, and their exact total score.
SELECT article_id, count(score)::INT AS scored, coalesce(sum(score), 0) AS total
FROM articles LEFT JOIN ${word_scores} USING (article_id)
WHERE title IS NOT NULL AND description IS NOT NULL AND snippet IS NOT NULL
GROUP BY article_id
