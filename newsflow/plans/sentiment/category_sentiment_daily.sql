SELECT category, published_day, count(*) AS articles,
       count(*) FILTER (label = 'positive') AS positive, count(*) FILTER (label = 'negative') AS negative,
       avg(actual_label) AS positive_share, avg(polarity) AS mean_polarity
FROM ${labelled_articles} LEFT JOIN ${article_categories} USING (article_id)
GROUP BY ALL
