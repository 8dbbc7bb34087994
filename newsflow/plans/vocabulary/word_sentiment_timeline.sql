SELECT word, month_start, count(*) AS articles, count(*) FILTER (label = 'negative') AS negative,
       count(DISTINCT source) AS sources, avg(polarity) AS mean_polarity
FROM ${dated_word_uses}
GROUP BY ALL
