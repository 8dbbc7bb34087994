WITH daily AS ${category_sentiment_daily}, spans AS (
    SELECT d.category, d.published_day, d.published_day - e.published_day < 7 AS recent, e.articles, e.positive
    FROM daily d JOIN daily e ON d.category = e.category AND d.published_day - e.published_day BETWEEN 0 AND 13
)
SELECT category, published_day,
       (sum(articles) FILTER (recent))::BIGINT AS articles_7d,
       sum(positive) FILTER (recent) / sum(articles) FILTER (recent) AS positive_share_7d,
       coalesce(sum(articles) FILTER (NOT recent), 0)::BIGINT AS articles_prior,
       sum(positive) FILTER (NOT recent) / sum(articles) FILTER (NOT recent) AS positive_share_prior
FROM spans
GROUP BY ALL
