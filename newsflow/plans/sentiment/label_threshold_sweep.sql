WITH judged AS (
    SELECT threshold_pct, total * 100 >= threshold_pct * greatest(scored, 1) AS meets, total >= 0 AS meets_zero
    FROM range(-100, 101, 5) thresholds(threshold_pct) LEFT JOIN ${article_scores} ON true
)
SELECT threshold_pct::INT AS threshold_pct, count(*) FILTER (meets) AS positive,
       count(*) FILTER (NOT meets) AS negative, count(*) FILTER (meets <> meets_zero) AS relabelled
FROM judged
GROUP BY ALL
