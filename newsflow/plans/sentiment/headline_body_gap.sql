WITH whole AS (
    SELECT * FROM articles
), titles AS (
    WITH articles AS (SELECT * REPLACE ('' AS description, '' AS snippet) FROM whole)
    SELECT * FROM ${article_polarity}
), bodies AS (
    WITH articles AS (SELECT * REPLACE ('' AS title) FROM whole)
    SELECT * FROM ${article_polarity}
)
SELECT source, count(*) AS articles,
       count(*) FILTER (t.actual_label < b.actual_label) AS darker_titles,
       count(*) FILTER (t.actual_label > b.actual_label) AS brighter_titles,
       avg(t.polarity - b.polarity) AS mean_gap
FROM whole JOIN titles t USING (article_id) JOIN bodies b USING (article_id)
WHERE t.scored > 0 AND b.scored > 0
GROUP BY source
