-- Every word occurrence with its article's split, and the word's counts in the training articles.
SELECT *, count(*) FILTER (split = 'train' AND label = 'positive') OVER (PARTITION BY word) AS positive,
          count(*) FILTER (split = 'train' AND label = 'negative') OVER (PARTITION BY word) AS negative
FROM ${labelled_occurrences}
JOIN (
    SELECT article_id, if(landed_at < TIMESTAMPTZ '2024-04-01 00:00:00+00', 'train', 'test') AS split FROM articles
) USING (article_id)
