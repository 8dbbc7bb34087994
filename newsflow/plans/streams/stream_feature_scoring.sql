WITH frozen AS ${word_class_counts}, arriving AS (
    WITH articles AS ${message_articles}
    SELECT * FROM articles JOIN ${labelled_occurrences} USING (article_id)
)
SELECT msg_partition, msg_offset, uuid,
       [1, coalesce(sum(positive), 0), coalesce(sum(negative), 0)]::BIGINT[] AS feature,
       (count(*) FILTER (positive IS NULL))::INT AS unseen_words, actual_label
FROM arriving LEFT JOIN frozen USING (word)
GROUP BY ALL
