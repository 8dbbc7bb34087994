SELECT article_id, split, sum(positive)::BIGINT AS positive_freq, sum(negative)::BIGINT AS negative_freq,
       (count(*) FILTER (positive + negative = 0))::INT AS unseen_words, actual_label
FROM ${split_occurrences}
GROUP BY ALL
