WITH labelled AS ${labelled_articles}, entries AS (
    SELECT 0 AS base, category, source, month_start, label, polarity
    FROM labelled LEFT JOIN ${article_categories} USING (article_id)
    UNION ALL
    SELECT 4, NULL, source, month_start, label, polarity FROM labelled
)
SELECT (base + grouping(source, month_start))::INT AS totalled, category, source, month_start, count(*) AS articles,
       count(*) FILTER (label = 'positive') AS positive, count(*) FILTER (label = 'negative') AS negative,
       avg(polarity) AS mean_polarity
FROM entries
GROUP BY base, category, CUBE (source, month_start)
