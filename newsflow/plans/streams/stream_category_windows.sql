WITH articles AS ${last_versions}
SELECT category,
       make_timestamptz(epoch_us(date_trunc('hour', make_timestamp(epoch_us("timestamp"))))) AS window_start,
       count(*) AS articles, count(*) FILTER (label = 'positive') AS positive,
       count(*) FILTER (label = 'negative') AS negative, avg(polarity) AS mean_polarity
FROM ${labelled_articles} JOIN ${article_categories} USING (article_id)
WHERE "timestamp" IS NOT NULL
GROUP BY ALL
