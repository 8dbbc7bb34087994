SELECT title, description, snippet, language, "timestamp", source, categories, count(DISTINCT article_id) AS copies,
       words, [1, sum(positive), sum(negative)]::BIGINT[] AS feature, actual_label
FROM ${labelled_articles}
JOIN ${article_words} USING (article_id)
JOIN ${word_occurrence_counts} USING (article_id)
GROUP BY ALL
