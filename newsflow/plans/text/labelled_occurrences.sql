-- Every word occurrence, empty words included, with its article's label.
SELECT article_id, unnest(words) AS word, generate_subscripts(words, 1) AS pos, label, actual_label
FROM ${article_words} JOIN ${article_polarity} USING (article_id)
