SELECT msg_partition, msg_offset, msg_time, reason, octet_length(msg_value)::INT AS value_bytes
FROM ${checked_messages}
WHERE reason IS NOT NULL
