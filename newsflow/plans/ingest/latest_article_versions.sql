SELECT published_at, uuid, msg_time, msg_partition, msg_offset, title,
       'landing/wire-' || published_at || '_' || uuid || '.json' AS object_name
FROM ${last_versions}
