WITH entries AS (
    SELECT *, make_timestamp(epoch_us(landed_at))::DATE > published_day AS late
    FROM ${labelled_articles} JOIN ${article_categories} USING (article_id)
)
SELECT category, published_day, count(*) AS articles, count(*) FILTER (late) AS late_articles,
       avg(actual_label) FILTER (NOT late) AS first_share, avg(actual_label) AS final_share,
       max(landed_at) AS last_landed
FROM entries
GROUP BY ALL
HAVING bool_or(late)
