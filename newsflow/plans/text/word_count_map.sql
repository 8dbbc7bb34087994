SELECT word, json_object('negative', negative, 'positive', positive)::VARCHAR AS counts
FROM ${word_class_counts}
