-- Each article key of the topic that reaches the feature table, with the content and the feature of its merged article.
WITH articles AS ${last_versions}, sums AS (
    SELECT article_id, sum(positive) AS positive, sum(negative) AS negative FROM ${word_occurrence_counts} GROUP BY ALL
)
SELECT published_at, uuid, actual_label, (title, description, snippet, language, source, categories) AS content,
       count(*) OVER merged AS copies,
       (sum(positive) OVER merged)::BIGINT AS positive, (sum(negative) OVER merged)::BIGINT AS negative
FROM ${labelled_articles} JOIN sums USING (article_id)
WHERE len(categories) > 0
WINDOW merged AS (PARTITION BY title, description, snippet, language, "timestamp", source, categories)
