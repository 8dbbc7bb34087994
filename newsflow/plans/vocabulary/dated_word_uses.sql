-- Each article with a valid publication time, once for each distinct non-empty word in it.
SELECT *
FROM (SELECT DISTINCT article_id, unnest(words) AS word FROM ${article_words})
JOIN ${labelled_articles} USING (article_id)
WHERE word <> '' AND published_day IS NOT NULL
