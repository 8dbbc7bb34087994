WITH entries AS (
    SELECT source, polarity,
           avg(polarity) OVER (
               PARTITION BY category, week_start ORDER BY source
               RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
           ) AS peers
    FROM ${labelled_articles} JOIN ${article_categories} USING (article_id)
    WHERE source IS NOT NULL AND week_start IS NOT NULL
)
SELECT source, count(*) AS entries, avg(polarity) AS mean_polarity, avg(peers) AS peer_polarity,
       avg(polarity) - avg(peers) AS bias
FROM entries
WHERE peers IS NOT NULL
GROUP BY source
