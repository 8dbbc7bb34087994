-- The feature table of the topic's articles, each in its last version.
WITH articles AS ${last_versions}
SELECT * FROM ${sentiment_features}
