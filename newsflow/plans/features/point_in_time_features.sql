WITH counted AS (
    SELECT *, count(*) FILTER (label = 'positive') OVER earlier AS positive,
              count(*) FILTER (label = 'negative') OVER earlier AS negative
    FROM ${labelled_occurrences}
    JOIN (SELECT article_id, make_timestamp(epoch_us(landed_at))::DATE AS landed_day FROM articles) USING (article_id)
    WINDOW earlier AS (PARTITION BY word ORDER BY landed_day RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
)
SELECT article_id, landed_day, sum(positive)::BIGINT AS positive_freq, sum(negative)::BIGINT AS negative_freq,
       actual_label
FROM counted
GROUP BY ALL
