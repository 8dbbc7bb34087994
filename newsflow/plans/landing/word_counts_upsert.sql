WITH earlier AS ${word_class_counts}, merged AS MATERIALIZED (
    SELECT * REPLACE (row_number() OVER () AS article_id) FROM ${landing_upsert}
), later AS (
    WITH articles AS (SELECT * FROM merged) SELECT * FROM ${word_class_counts}
)
SELECT word, coalesce(l.negative, 0) AS negative, coalesce(l.positive, 0) AS positive,
       coalesce(l.negative, 0) - coalesce(e.negative, 0) AS negative_change,
       coalesce(l.positive, 0) - coalesce(e.positive, 0) AS positive_change
FROM earlier e FULL JOIN later l USING (word)
