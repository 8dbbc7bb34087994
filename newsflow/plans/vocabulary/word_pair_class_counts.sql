WITH pairs AS (
    SELECT word AS first_word, lead(word) OVER (PARTITION BY article_id ORDER BY pos) AS second_word, label
    FROM ${labelled_occurrences}
    WHERE word <> ''
)
SELECT first_word, second_word,
       count(*) FILTER (label = 'negative') AS negative, count(*) FILTER (label = 'positive') AS positive
FROM pairs
WHERE second_word IS NOT NULL
GROUP BY first_word, second_word
HAVING count(*) >= 2
