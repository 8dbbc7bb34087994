WITH daily AS ${category_sentiment_daily}, compared AS (
    SELECT d.category, d.published_day, d.articles AS n, d.positive AS k, sum(e.articles) AS m, sum(e.positive) AS b
    FROM daily d JOIN daily e ON d.category = e.category AND d.published_day - e.published_day BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT category, published_day, n AS articles, m::BIGINT AS baseline_articles,
       (k * m - n * b) / sqrt(n * b * (m - b)) AS z,
       CASE WHEN n >= 5 AND z <= -3 THEN 'drop' WHEN n >= 5 AND z >= 3 THEN 'rise' ELSE 'none' END AS alert
FROM compared
WHERE 0 < b AND b < m
