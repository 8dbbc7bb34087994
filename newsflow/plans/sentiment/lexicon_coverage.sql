SELECT language, count(*) AS articles,
       count(*) FILTER (scored IS NULL) AS null_text,
       count(*) FILTER (scored = 0) AS unscored,
       count(*) FILTER (scored > 0 AND total = 0) AS balanced,
       count(*) FILTER (total > 0) AS above_zero,
       count(*) FILTER (total < 0) AS below_zero,
       (unscored + balanced) / nullif(unscored + balanced + above_zero, 0) AS default_share
FROM articles LEFT JOIN ${article_scores} USING (article_id)
GROUP BY language
