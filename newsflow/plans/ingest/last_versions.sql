-- The last accepted message of each article key.
SELECT * FROM ${message_articles}
QUALIFY row_number() OVER (
    PARTITION BY published_at, uuid ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC
) = 1
