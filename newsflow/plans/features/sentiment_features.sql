WITH occurrences AS ${labelled_occurrences}, counts AS (
    SELECT word, sum(actual_label) AS positive, sum(1 - actual_label) AS negative FROM occurrences GROUP BY word
), merged AS (
    SELECT title, description, snippet, language, "timestamp", source, categories, actual_label,
           list(word ORDER BY article_id, occurrences.pos) AS words,
           [1, sum(positive), sum(negative)]::BIGINT[] AS feature
    FROM articles
    JOIN ${published_instants} USING (article_id)
    JOIN occurrences USING (article_id)
    JOIN counts USING (word)
    GROUP BY ALL
)
SELECT title, description, snippet, language, "timestamp", source, unnest(categories) AS categories,
       words, feature, actual_label
FROM merged
