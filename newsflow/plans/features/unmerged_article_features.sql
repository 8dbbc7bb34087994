WITH counted AS (
    SELECT *, sum(actual_label) OVER (PARTITION BY word) AS positive,
              sum(1 - actual_label) OVER (PARTITION BY word) AS negative
    FROM ${labelled_occurrences}
    WHERE word <> ''
), sums AS (
    SELECT article_id, actual_label, count(*)::INT AS word_count,
           [1, sum(positive), sum(negative)]::BIGINT[] AS feature
    FROM counted
    GROUP BY ALL
), elements AS (
    SELECT article_id, (generate_subscripts(categories, 1) - 1)::INT AS category_pos, unnest(categories) AS category
    FROM articles
)
SELECT article_id, category_pos, category, word_count, feature, actual_label
FROM sums LEFT JOIN elements USING (article_id)
