SELECT min(article_id) AS first_article_id, count(*) AS copies, count(DISTINCT uuid) AS uuids,
       title, source, "timestamp"
FROM articles JOIN ${published_instants} USING (article_id)
WHERE title IS NOT NULL AND description IS NOT NULL AND snippet IS NOT NULL
GROUP BY title, description, snippet, language, source, categories, "timestamp"
HAVING count(*) > 1
