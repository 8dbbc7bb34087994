WITH articles AS ${last_versions}
SELECT * FROM ${word_class_counts}
