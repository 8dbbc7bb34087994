WITH counted AS (
    SELECT *, count(*) FILTER (label = 'positive') OVER others AS positive,
              count(*) FILTER (label = 'negative') OVER others AS negative
    FROM ${labelled_occurrences}
    WINDOW others AS (
        PARTITION BY word ORDER BY article_id
        RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
    )
)
SELECT article_id, sum(positive)::BIGINT AS positive_freq, sum(negative)::BIGINT AS negative_freq, actual_label
FROM counted
GROUP BY ALL
