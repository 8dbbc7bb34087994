WITH live AS (
    SELECT category, make_timestamp(epoch_us(window_start))::DATE AS published_day,
           sum(articles)::BIGINT AS articles, sum(negative)::BIGINT AS negative
    FROM ${stream_category_windows}
    GROUP BY ALL
), usual AS (
    SELECT category, sum(articles) AS usual_articles, sum(negative) AS usual_negative
    FROM ${category_sentiment_daily}
    GROUP BY category
)
SELECT live.*, negative / articles AS negative_share, usual_negative / usual_articles AS baseline_share
FROM live JOIN usual USING (category)
WHERE articles >= 2 AND 2 * negative * usual_articles > 3 * usual_negative * articles
