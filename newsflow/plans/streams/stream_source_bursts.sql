WITH gaps AS (
    SELECT *, epoch_us(msg_time) - lag(epoch_us(msg_time)) OVER (PARTITION BY source ORDER BY msg_time) AS gap
    FROM ${labelled_messages}
    WHERE source IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 30 * 60 * 1000000) OVER (PARTITION BY source ORDER BY msg_time) AS burst
    FROM gaps
)
SELECT source, min(msg_time) AS first_time, max(msg_time) AS last_time, count(*) AS messages,
       count(*) FILTER (label = 'negative') AS negative
FROM numbered
GROUP BY source, burst
