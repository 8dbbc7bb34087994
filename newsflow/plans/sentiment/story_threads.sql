WITH RECURSIVE labelled AS ${labelled_articles}, links AS (
    SELECT article_id AS a, min(article_id) OVER (PARTITION BY uuid) AS b FROM labelled WHERE uuid <> ''
    UNION
    SELECT article_id, min(article_id) OVER (PARTITION BY title, description, snippet) FROM labelled WHERE title <> ''
), neighbors AS (
    SELECT a, b FROM links UNION SELECT b, a FROM links
), reached(article_id, origin) AS (
    SELECT a, a FROM neighbors GROUP BY a HAVING a <= min(b)
    UNION
    SELECT b, origin FROM reached JOIN neighbors ON a = article_id WHERE origin < b
)
SELECT thread_id, count(*) AS articles, count(*) FILTER (label = 'negative') AS negative,
       count(DISTINCT source) AS sources,
       first(label ORDER BY landed_at, article_id) AS first_label,
       last(label ORDER BY landed_at, article_id) AS last_label
FROM labelled JOIN (SELECT article_id, min(origin) AS thread_id FROM reached GROUP BY article_id) USING (article_id)
GROUP BY thread_id
HAVING count(*) > 1
