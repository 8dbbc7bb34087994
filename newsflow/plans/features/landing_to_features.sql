WITH articles AS (SELECT * FROM ${selected_objects} WHERE is_object)
SELECT * FROM ${sentiment_features}
