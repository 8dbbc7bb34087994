WITH counts AS (
    SELECT category, label, word, count(*) AS own_count,
           (sum(count(*)) OVER (PARTITION BY category, word) - count(*))::BIGINT AS other_count,
           (own_count + 1) / (other_count + 1) AS ratio
    FROM ${labelled_occurrences} JOIN ${article_categories} USING (article_id)
    WHERE word <> ''
    GROUP BY category, label, word
)
SELECT category, label,
       row_number() OVER (PARTITION BY category, label ORDER BY ratio DESC, own_count DESC, word)::INT AS place,
       word, own_count, other_count, ratio
FROM counts
WHERE own_count >= 5
QUALIFY place <= 20
