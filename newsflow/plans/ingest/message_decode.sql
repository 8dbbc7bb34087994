SELECT msg_partition, msg_offset, msg_time,
       uuid, published_at, title, description, snippet, language, source, categories, raw
FROM ${checked_messages}
WHERE reason IS NULL
