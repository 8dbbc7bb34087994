-- The articles that have a text, with their polarity, label and publication time.
SELECT *, date_trunc('week', published_day)::DATE AS week_start, date_trunc('month', published_day)::DATE AS month_start
FROM articles JOIN ${article_polarity} USING (article_id) JOIN ${published_instants} USING (article_id)
