WITH gloomy AS (
    SELECT *, lag(published_day) OVER (PARTITION BY category ORDER BY published_day) AS previous_day
    FROM ${category_sentiment_daily}
    WHERE category IS NOT NULL AND published_day IS NOT NULL AND negative > positive
), numbered AS (
    SELECT *, count(*) FILTER (published_day - previous_day > 1)
                  OVER (PARTITION BY category ORDER BY published_day) AS spell
    FROM gloomy
)
SELECT category, min(published_day) AS first_day, max(published_day) AS last_day, count(*)::INT AS spell_days,
       sum(articles)::BIGINT AS articles, sum(negative)::BIGINT AS negative
FROM numbered
GROUP BY category, spell
