WITH articles AS (
    SELECT poll_id || ':' || pos AS article_id, *
    FROM ${feed_elements}
    WHERE published_at IS NOT NULL AND uuid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY published_at, uuid ORDER BY polled_at DESC, poll_id DESC, pos DESC) = 1
)
SELECT * FROM ${sentiment_features}
