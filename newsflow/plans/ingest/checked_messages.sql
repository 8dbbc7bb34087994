-- Each message once, decoded, with the reason to reject it, if any.
WITH documents AS (
    SELECT DISTINCT msg_partition, msg_offset, msg_time, msg_value, try(decode(msg_value)) AS raw
    FROM topic_messages
)
SELECT *,
       CASE WHEN msg_value IS NULL THEN 'null_value'
            WHEN NOT is_object THEN 'malformed'
            WHEN uuid IS NULL THEN 'missing_uuid'
            WHEN published_at IS NULL THEN 'missing_published_at' END AS reason
FROM ${decoded_documents}
