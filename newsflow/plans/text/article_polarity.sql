SELECT article_id,
       scored,
       total::DOUBLE / greatest(scored, 1) AS polarity,
       if(total >= 0, 'positive', 'negative') AS label,
       (total >= 0)::INT AS actual_label
FROM ${article_scores}
