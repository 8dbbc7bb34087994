SELECT article_id,
       CASE WHEN words IS NULL THEN 'null_text'
            WHEN len(words) = 0 THEN 'no_words'
            WHEN coalesce(len(categories), 0) = 0 THEN 'no_categories'
            WHEN article_id > min(article_id) OVER identical THEN 'merged'
            ELSE 'kept' END AS outcome,
       outcome NOT IN ('null_text', 'no_words') AS in_counts,
       if(outcome = 'kept', len(categories), 0)::INT AS feature_rows
FROM articles JOIN ${published_instants} USING (article_id) LEFT JOIN ${article_words} USING (article_id)
WINDOW identical AS (PARTITION BY title, description, snippet, language, source, categories, "timestamp")
