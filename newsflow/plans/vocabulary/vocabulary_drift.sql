WITH occurrences AS (
    SELECT word, make_timestamp(epoch_us(landed_at)) AS landed
    FROM (SELECT article_id, unnest(words) AS word FROM ${article_words}) JOIN articles USING (article_id)
    WHERE word <> ''
), baseline AS (
    SELECT word, count(*) / sum(count(*)) OVER () AS q
    FROM occurrences WHERE landed < TIMESTAMP '2024-04-01' GROUP BY word
), weekly AS (
    SELECT week_start, word, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY week_start) AS p
    FROM (SELECT *, date_trunc('week', landed)::DATE AS week_start FROM occurrences)
    WHERE landed >= TIMESTAMP '2024-04-01'
    GROUP BY week_start, word
), compared AS (
    SELECT week_start, n, p, q, (coalesce(p, 0) + coalesce(q, 0)) / 2 AS middle
    FROM weekly
    FULL JOIN (SELECT * FROM baseline, (SELECT DISTINCT week_start FROM weekly)) USING (week_start, word)
)
SELECT week_start, sum(n)::BIGINT AS occurrences, count(*) FILTER (q IS NULL) AS new_words,
       coalesce(sum(n) FILTER (q IS NULL), 0) / sum(n) AS unseen_share,
       (sum(p * log2(p / middle)) + sum(q * log2(q / middle))) / 2 AS divergence
FROM compared
GROUP BY week_start
