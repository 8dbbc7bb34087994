SELECT article_id, (pos - 1)::INT AS word_pos, word,
       count(*) FILTER (label = 'negative') OVER (PARTITION BY word) AS negative,
       count(*) FILTER (label = 'positive') OVER (PARTITION BY word) AS positive
FROM ${labelled_occurrences}
