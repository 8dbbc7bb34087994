WITH articles AS (SELECT msg_partition || ':' || msg_offset AS article_id, * FROM ${checked_messages})
SELECT msg_partition,
       make_timestamptz(epoch_us(date_trunc('hour', make_timestamp(epoch_us(msg_time))))) AS window_start,
       count(*) AS messages, count(reason) AS rejected,
       count(*) FILTER (reason IS NULL AND "timestamp" IS NULL) AS undated,
       count(*) FILTER (reason IS NULL AND epoch_us(msg_time) - epoch_us("timestamp") > 86400000000) AS stale,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM articles JOIN ${published_instants} USING (article_id)
GROUP BY ALL
