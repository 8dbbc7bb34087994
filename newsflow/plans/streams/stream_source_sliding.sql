WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, make_timestamp(epoch_us(msg_time)))
                  - to_hours(unnest([0, 6, 12, 18])) AS opens
    FROM ${labelled_messages}
)
SELECT source, make_timestamptz(epoch_us(opens)) AS window_start, count(*) AS messages,
       count(*) FILTER (label = 'negative') AS negative, avg(polarity) AS mean_polarity
FROM windowed
GROUP BY ALL
