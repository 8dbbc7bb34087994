-- The accepted messages that have a text, with their polarity and label.
WITH articles AS ${message_articles}
SELECT * FROM articles JOIN ${article_polarity} USING (article_id)
