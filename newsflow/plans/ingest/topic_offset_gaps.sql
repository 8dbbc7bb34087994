SELECT msg_partition, msg_offset AS after_offset,
       lead(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS before_offset,
       before_offset - msg_offset - 1 AS missing
FROM topic_messages
QUALIFY missing > 0
