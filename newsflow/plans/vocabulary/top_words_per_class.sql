SELECT label, row_number() OVER (PARTITION BY label ORDER BY occurrences DESC, word)::INT AS place, word,
       occurrences, occurrences / sum(occurrences) OVER (PARTITION BY label) AS share
FROM ${word_label_counts}
WHERE word <> ''
QUALIFY place <= 50
