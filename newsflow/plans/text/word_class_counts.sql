SELECT word, count(*) FILTER (label = 'negative') AS negative, count(*) FILTER (label = 'positive') AS positive
FROM ${labelled_occurrences}
GROUP BY word
