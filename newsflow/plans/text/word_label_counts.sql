SELECT word, label, count(*) AS occurrences FROM ${labelled_occurrences} GROUP BY ALL
