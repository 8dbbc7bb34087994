SELECT category, month_start, label,
       row_number() OVER (
           PARTITION BY category, month_start, label
           ORDER BY (abs(total) * 10000000)::HUGEINT * 1000000000000000000 // scored DESC, scored DESC, article_id
       )::INT AS place,
       article_id, title, polarity
FROM ${labelled_articles}
JOIN ${article_scores} USING (article_id, scored)
JOIN ${article_categories} USING (article_id)
WHERE total <> 0 AND month_start IS NOT NULL
QUALIFY place <= 5
