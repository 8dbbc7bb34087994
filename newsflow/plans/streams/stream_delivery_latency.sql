SELECT e.poll_id, e.pos, e.uuid, count(m.msg_time) AS matches,
       epoch_us(min(m.msg_time)) - epoch_us(e.polled_at) AS latency_micros
FROM ${feed_elements} e
LEFT JOIN ${message_decode} m
    ON m.published_at = e.published_at AND m.uuid = e.uuid
    AND epoch_us(m.msg_time) - epoch_us(e.polled_at) BETWEEN 0 AND 600000000
WHERE e.published_at IS NOT NULL AND e.uuid IS NOT NULL
GROUP BY e.poll_id, e.pos, e.uuid, e.polled_at
