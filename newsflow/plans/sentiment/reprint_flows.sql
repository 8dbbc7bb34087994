WITH copies AS (
    SELECT source, label, first_value(source) OVER printings AS origin,
           epoch_us(landed_at) - first_value(epoch_us(landed_at)) OVER printings AS lag_micros
    FROM ${labelled_articles}
    WHERE source IS NOT NULL AND title <> ''
    WINDOW printings AS (PARTITION BY title, description, snippet ORDER BY landed_at, source)
    QUALIFY row_number() OVER (PARTITION BY title, description, snippet, source ORDER BY landed_at) = 1
)
SELECT origin, source, count(*) AS texts, count(*) FILTER (label = 'negative') AS negative,
       avg(lag_micros) / 1000000 AS mean_lag_seconds
FROM copies
WHERE source <> origin
GROUP BY ALL
