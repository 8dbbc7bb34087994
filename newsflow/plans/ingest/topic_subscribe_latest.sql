SELECT msg_partition, msg_offset, msg_time, reason IS NULL AS accepted,
       if(reason IS NULL, uuid, NULL) AS uuid, if(reason IS NULL, published_at, NULL) AS published_at
FROM ${checked_messages}
QUALIFY msg_offset >= min(msg_offset) FILTER (msg_time >= TIMESTAMPTZ '2024-04-01 00:00:00+00')
    OVER (PARTITION BY msg_partition)
